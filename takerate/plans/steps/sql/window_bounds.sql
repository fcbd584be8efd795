SELECT anchor_day, anchor_day - 29 AS first_day, anchor_day - 30 AS threshold_day FROM anchor
