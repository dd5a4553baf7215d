WITH measures AS (
    SELECT COLUMNS(* EXCLUDE (
        row_id, arrived_at, report_time, enodeb_name, frequency_band, duplex_mode, cell_name, dl_earfcn,
        dl_bandwidth, txrx_mode, local_cell_id, enodeb_function, latitude, longitude, integrity
    ))::DOUBLE
    FROM cell_kpis
),
stacked AS (
    SELECT measure_name, IF(isfinite(raw), raw, NULL) AS value
    FROM measures UNPIVOT INCLUDE NULLS (raw FOR measure_name IN (COLUMNS(*)))
)
SELECT measure_name, count(*) - count(value) AS n_missing, count(value) AS n_present,
    count(*) FILTER (value = 0) AS n_zero, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean_present, avg(coalesce(value, 0)) AS mean_filled
FROM stacked GROUP BY ALL
