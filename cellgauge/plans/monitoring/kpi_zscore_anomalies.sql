WITH samples AS (
    SELECT meas_obj_ldn, kpi_name, begin_at, number AS kpi_value FROM counters
    WHERE family = 'radio' AND meas_obj_ldn <> '' AND kpi_name <> '' AND begin_at IS NOT NULL AND number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY meas_obj_ldn, kpi_name, begin_at ORDER BY arrived_at DESC, record_id DESC
    ) = 1
)
SELECT *, count(*) OVER history AS history_count, avg(kpi_value) OVER history AS history_mean,
    stddev_samp(kpi_value) OVER history AS history_sd, (kpi_value - history_mean) / nullif(history_sd, 0) AS z_score
FROM samples
WINDOW history AS (PARTITION BY meas_obj_ldn, kpi_name ORDER BY begin_at ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
QUALIFY history_count >= 8 AND history_sd > 0.000001 AND round(abs(z_score), 6) > 3
