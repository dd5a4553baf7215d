WITH samples AS (
    SELECT node_id, kpi_name, begin_at, value FROM counters
    WHERE node_id IS NOT NULL AND meas_obj_ldn IS NOT NULL AND kpi_name IS NOT NULL
        AND begin_at IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY node_id, meas_obj_ldn, kpi_name, begin_at ORDER BY arrived_at DESC, record_id DESC
    ) = 1
)
SELECT node_id, kpi_name, date_trunc('hour', begin_at) AS hour_start,
    count(*) AS samples, sum(value) AS value_sum, min(value) AS value_min, max(value) AS value_max
FROM samples GROUP BY ALL
