WITH samples AS (
    SELECT local_dn, meas_obj_ldn, begin_at, number AS used,
        max(begin_at) OVER (PARTITION BY local_dn, meas_obj_ldn) AS last_at, epoch(begin_at - last_at) / 86400 AS age
    FROM counters
    WHERE kpi_name = 'Mem.Used.Pct' AND local_dn <> '' AND meas_obj_ldn <> ''
        AND begin_at IS NOT NULL AND number > 0 AND number <= 100
    QUALIFY row_number() OVER (
        PARTITION BY local_dn, meas_obj_ldn, begin_at ORDER BY arrived_at DESC, record_id DESC
    ) = 1
),
lines AS (
    SELECT local_dn, meas_obj_ldn, last_at, count(*) AS samples,
        regr_intercept(used, age) AS fitted_pct, regr_slope(used, age) AS rise
    FROM samples WHERE age >= -3 GROUP BY ALL HAVING count(*) >= 12
)
SELECT * EXCLUDE (rise), fitted_pct + rise AS next_day_pct, rise > 2 AS is_leaking,
    IF(rise > 2, greatest((100 - fitted_pct) / rise, 0), NULL) AS days_left
FROM lines
