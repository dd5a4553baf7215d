WITH expected AS (
    SELECT 'network_xml' AS folder, file_name, arrived_at FROM network_xml_files WHERE file_name LIKE '%.xml'
    UNION ALL SELECT 'gzip_xml', file_name, arrived_at FROM gzip_xml_files WHERE file_name LIKE '%.gz'
    UNION ALL SELECT 'hardware_xml', file_name, arrived_at FROM hardware_xml_files WHERE file_name LIKE '%.xml'
    UNION ALL SELECT 'lte_csv', file_name, arrived_at FROM lte_csv_files WHERE file_name LIKE '%.csv'
    UNION ALL SELECT feed || '_json', file_name, arrived_at FROM staged_json_files WHERE file_name LIKE '%.json'
),
processed AS (
    SELECT folder, stored_name AS file_name FROM done_files WHERE NOT ends_with(folder, '_json')
    UNION ALL
    SELECT folder, substr(stored_name, 27) FROM done_files
    WHERE ends_with(folder, '_json') AND regexp_matches(stored_name, '^processed_\d{8}_\d{6}_')
)
SELECT folder, file_name, count(*) AS deliveries,
    min(arrived_at) AT TIME ZONE 'UTC' AS first_arrived, max(arrived_at) AT TIME ZONE 'UTC' AS last_arrived
FROM expected ANTI JOIN processed USING (folder, file_name) GROUP BY ALL
