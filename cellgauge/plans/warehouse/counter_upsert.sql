SELECT meas_obj_ldn, kpi_name, begin_at, record_id, node_id, value AS kpi_value,
    min(arrived_at) OVER same_key AS first_arrived
FROM counters WHERE family = 'radio' AND meas_obj_ldn <> '' AND kpi_name IS NOT NULL AND begin_at IS NOT NULL
WINDOW same_key AS (PARTITION BY meas_obj_ldn, kpi_name, begin_at)
QUALIFY row_number() OVER (same_key ORDER BY arrived_at DESC, record_id DESC) = 1
