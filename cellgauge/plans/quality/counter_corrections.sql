WITH samples AS (
    SELECT family, sender, meas_obj_ldn, kpi_name, begin_at,
        first(value ORDER BY arrived_at, record_id) AS first_value,
        last(value ORDER BY arrived_at, record_id) AS final_value,
        floor(epoch(max(arrived_at) - min(arrived_at)))::BIGINT AS wait
    FROM counters
    WHERE sender <> '' AND meas_obj_ldn <> '' AND kpi_name <> '' AND begin_at IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
)
SELECT family, kpi_name, begin_at::DATE AS event_day, count(*) AS samples,
    count(*) FILTER (first_value <> final_value) AS corrected,
    sum(first_value) AS first_sum, sum(final_value) AS final_sum,
    max(wait) FILTER (first_value <> final_value) AS longest_wait
FROM samples GROUP BY ALL
