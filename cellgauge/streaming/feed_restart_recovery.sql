WITH arrays AS (
    SELECT file_id, feed, IF(json_valid(body) AND regexp_matches(body, '^\s*\['), body, '[]') AS content
    FROM staged_json_files WHERE file_name LIKE '%.json' AND feed IN ('network', 'gzip', 'hardware')
        -- DuckDB takes a comma before a closing bracket for valid JSON.
        AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]')
)
SELECT file_id, CASE feed WHEN 'network' THEN 'xmlt_fast' WHEN 'gzip' THEN 'xmlt' ELSE 'xmlhard' END AS topic,
    count(*) AS messages, count(DISTINCT record ->> 'kpiName') AS kpi_names
FROM (SELECT file_id, feed, unnest(json_extract(content, '$[*]')) AS record FROM arrays)
GROUP BY ALL HAVING bool_and(json_type(record) = 'OBJECT')
