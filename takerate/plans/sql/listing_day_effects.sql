WITH sweep_0 AS (
    SELECT nm_id, rr_dt, avg(rate) AS rk, 0::DOUBLE AS day_effect
    FROM kept_lines
    WHERE is_trade AND nm_id <> '' AND retail > 0 AND pay IS NOT NULL
    GROUP BY nm_id, rr_dt
),
sweep_1 AS (
    SELECT *, median(rk - listing_level) OVER (PARTITION BY rr_dt) AS day_effect
    FROM (
        SELECT nm_id, rr_dt, rk, median(rk - day_effect) OVER (PARTITION BY nm_id) AS listing_level
        FROM sweep_0
    )
),
sweep_2 AS (
    SELECT *, median(rk - listing_level) OVER (PARTITION BY rr_dt) AS day_effect
    FROM (
        SELECT nm_id, rr_dt, rk, median(rk - day_effect) OVER (PARTITION BY nm_id) AS listing_level
        FROM sweep_1
    )
),
sweep_3 AS (
    SELECT *, median(rk - listing_level) OVER (PARTITION BY rr_dt) AS day_effect
    FROM (
        SELECT nm_id, rr_dt, rk, median(rk - day_effect) OVER (PARTITION BY nm_id) AS listing_level
        FROM sweep_2
    )
),
sweep_4 AS (
    SELECT *, median(rk - listing_level) OVER (PARTITION BY rr_dt) AS day_effect
    FROM (
        SELECT nm_id, rr_dt, rk, median(rk - day_effect) OVER (PARTITION BY nm_id) AS listing_level
        FROM sweep_3
    )
),
sweep_5 AS (
    SELECT *, median(rk - listing_level) OVER (PARTITION BY rr_dt) AS day_effect
    FROM (
        SELECT nm_id, rr_dt, rk, median(rk - day_effect) OVER (PARTITION BY nm_id) AS listing_level
        FROM sweep_4
    )
)
SELECT * FROM sweep_5
