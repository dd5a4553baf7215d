SELECT feed, source_file, count(*) AS row_count, count(DISTINCT record_id) AS record_count,
    count(DISTINCT arrived_at) AS loads, min(arrived_at) AS first_loaded, max(arrived_at) AS last_loaded,
    count(DISTINCT nullif(meas_obj_ldn, '')) AS objects, count(*) OVER (PARTITION BY feed) AS feed_files
FROM counters GROUP BY feed, source_file
