SELECT rr_dt FROM period_days
