WITH files AS (
    SELECT 'gzip_xml' AS folder, * FROM gzip_xml_files
    UNION ALL BY NAME SELECT 'network_xml' AS folder, * REPLACE (encode(body) AS body) FROM network_xml_files
    UNION ALL BY NAME SELECT 'hardware_xml' AS folder, * REPLACE (encode(body) AS body) FROM hardware_xml_files
    UNION ALL BY NAME SELECT 'lte_csv' AS folder, * REPLACE (encode(body) AS body) FROM lte_csv_files
),
earliest AS (
    SELECT folder, file_id,
        nullif(first(file_id) OVER (PARTITION BY folder, file_name, body ORDER BY arrived_at, file_id), file_id)
            AS alike,
        nullif(first(file_id) OVER (PARTITION BY folder, body ORDER BY arrived_at, file_id), file_id) AS same_body,
        nullif(first(file_id) OVER (PARTITION BY folder, file_name ORDER BY arrived_at, file_id), file_id) AS same_name
    FROM files
)
SELECT folder, file_id,
    CASE WHEN alike IS NOT NULL THEN 'repeat' WHEN same_body IS NOT NULL THEN 'copy'
        WHEN same_name IS NOT NULL THEN 'revision' ELSE 'first' END AS kind,
    coalesce(alike, same_body, same_name) AS original_id
FROM earliest
