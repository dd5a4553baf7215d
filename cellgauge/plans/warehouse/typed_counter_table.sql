SELECT DISTINCT family, record_id, sender, meas_obj_ldn, kpi_name, begin_at, end_at,
    TRY_CAST(regexp_extract(gran_period, '^PT(\d+)S$', 1) AS INTEGER) AS period_seconds,
    value AS value_double, whole_value AS value_int
FROM counters
