WITH samples AS (
    SELECT local_dn, meas_obj_ldn, begin_at, number FROM counters
    WHERE kpi_name = 'Icmp.Msgs.Total' AND local_dn <> '' AND meas_obj_ldn <> '' AND begin_at IS NOT NULL AND number > 0
    QUALIFY row_number() OVER (
        PARTITION BY local_dn, meas_obj_ldn, begin_at ORDER BY arrived_at DESC, record_id DESC
    ) = 1
),
steps AS (
    SELECT *, number - lag(number) OVER (PARTITION BY local_dn, meas_obj_ldn ORDER BY begin_at) AS step FROM samples
)
SELECT local_dn, meas_obj_ldn, date_trunc('hour', begin_at) AS hour_start, count(*) AS step_count,
    sum(IF(step < 0, number, step)) AS messages, count(*) FILTER (step < 0) AS resets
FROM steps WHERE step IS NOT NULL GROUP BY ALL
