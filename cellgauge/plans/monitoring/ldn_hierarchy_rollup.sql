WITH samples AS (
    SELECT meas_obj_ldn, kpi_name, begin_at, value, string_split(meas_obj_ldn, ',') AS pieces FROM counters
    WHERE family = 'radio' AND (kpi_name LIKE '%.Att' OR kpi_name LIKE '%.Succ') AND meas_obj_ldn <> ''
        AND begin_at IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY meas_obj_ldn, kpi_name, begin_at ORDER BY arrived_at DESC, record_id DESC
    ) = 1
)
SELECT array_to_string(pieces[1:depth], ',') AS object_path, kpi_name, begin_at::DATE AS event_day,
    depth::INT AS path_depth, count(DISTINCT meas_obj_ldn) AS objects, count(*) AS samples, sum(value) AS value_sum
FROM (SELECT *, generate_subscripts(pieces, 1) AS depth FROM samples)
GROUP BY ALL
