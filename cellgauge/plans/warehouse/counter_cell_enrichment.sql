WITH records AS (
    SELECT DISTINCT record_id, node_id, kpi_name, begin_at,
        [TRY_CAST(piece[6:] AS INTEGER) FOR piece IN string_split(meas_obj_ldn, ',')
            IF regexp_full_match(piece, 'Cell=[0-9]+') AND TRY_CAST(piece[6:] AS INTEGER) IS NOT NULL][1] AS local_cell_id
    FROM counters WHERE family = 'radio'
), reports AS (
    SELECT *, try_strptime(report_time, '%m-%d-%Y %H:%M') AS reported_at
    FROM cells WHERE cell_name IS NOT NULL AND hour_start IS NOT NULL
), matched AS (
    SELECT record_id, node_id, r.local_cell_id, kpi_name, begin_at, count(row_id) AS n_reports,
        first(
            struct_pack(row_id, cell_name, enodeb_name, frequency_band, dl_bandwidth, latitude, longitude)
            ORDER BY reported_at DESC, arrived_at DESC, row_id DESC
        ) FILTER (reported_at <= begin_at) AS best
    FROM records r LEFT JOIN reports c ON c.enodeb_function = 'FN_' || node_id AND c.local_cell_id = r.local_cell_id
    GROUP BY ALL
)
SELECT record_id, node_id, local_cell_id, kpi_name, begin_at,
    CASE WHEN node_id IS NULL OR local_cell_id IS NULL OR begin_at IS NULL THEN 'no_key'
        WHEN n_reports = 0 THEN 'unknown_cell' WHEN best IS NULL THEN 'too_early' ELSE 'matched' END AS outcome,
    best.*
FROM matched
