WITH judged AS (
    SELECT *, CASE
        WHEN EXISTS (
            SELECT 1 FROM backup_files AS backup
            WHERE folder = feed || '_json' AND md5(backup.body) = md5(staged.body)
                AND regexp_matches(stored_name, '^backup_\d{8}_\d{6}_') AND substr(stored_name, 24) = file_name
        ) THEN 'known'
        WHEN row_number() OVER (PARTITION BY feed, file_name, body ORDER BY arrived_at, file_id) = 1 THEN 'new'
        ELSE 'repeat'
    END AS outcome
    FROM staged_json_files AS staged WHERE file_name LIKE '%.json'
)
SELECT file_id, feed, file_name, md5(body) AS content_md5, outcome,
    IF(outcome = 'new', strftime(arrived_at AT TIME ZONE 'UTC', 'backup_%Y%m%d_%H%M%S_') || file_name, NULL)
        AS backup_name
FROM judged
