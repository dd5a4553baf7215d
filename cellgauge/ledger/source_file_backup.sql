WITH files AS (
    SELECT 'network_xml' AS folder, * FROM network_xml_files WHERE file_name LIKE '%.xml'
    UNION ALL BY NAME SELECT 'hardware_xml' AS folder, * FROM hardware_xml_files WHERE file_name LIKE '%.xml'
    UNION ALL BY NAME SELECT 'lte_csv' AS folder, * FROM lte_csv_files WHERE file_name LIKE '%.csv'
),
stamped AS (SELECT *, strftime(arrived_at AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S') AS stamp FROM files)
SELECT folder, file_id, file_name,
    IF(folder = 'lte_csv', replace(stamp, '_', ''), stamp) || '_' || file_name AS backup_name,
    strlen(body) AS size_bytes, md5(body) AS content_md5,
    count(*) OVER (PARTITION BY folder, backup_name) > 1 AS name_clash
FROM stamped
