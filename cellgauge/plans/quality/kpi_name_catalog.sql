WITH names AS (
    SELECT family, meas_info_id, kpi_id, kpi_name, count(DISTINCT record_id) AS record_count,
        count(DISTINCT sender) AS senders, min(begin_at) AS first_seen, max(begin_at) AS last_seen,
        CASE WHEN kpi_name IS NULL THEN 'unnamed' WHEN starts_with(kpi_name, 'UNKNOWN_') THEN 'undeclared'
            ELSE 'named' END AS name_state
    FROM counters GROUP BY ALL
)
SELECT *, count(*) FILTER (name_state = 'named') OVER (PARTITION BY family, meas_info_id, kpi_id) AS names_at_position
FROM names
