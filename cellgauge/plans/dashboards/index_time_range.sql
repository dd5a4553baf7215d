WITH axis AS (
    SELECT index_name,
        unnest(range(TIMESTAMP '2025-03-09 12:00', TIMESTAMP '2025-03-11 12:00', INTERVAL 1 HOUR)) AS hour_start
    FROM (VALUES ('filesxmlonly'), ('filesgziphere'), ('filescsv'), ('xmlhardware')) AS indices (index_name)
)
SELECT axis.index_name, hour_start, count(event_time) AS documents
FROM axis LEFT JOIN messages ON messages.index_name = axis.index_name AND date_trunc('hour', event_time) = hour_start
GROUP BY ALL
