SELECT local_dn, meas_obj_ldn, kpi_name, begin_at, value AS kpi_value, record_id
FROM counters
WHERE local_dn <> '' AND meas_obj_ldn <> '' AND kpi_name <> '' AND begin_at IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY local_dn, meas_obj_ldn, kpi_name ORDER BY begin_at DESC, arrived_at DESC, record_id DESC
) = 1
