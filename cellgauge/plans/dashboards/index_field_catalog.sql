WITH objects AS (
    SELECT topic, msg_offset, index_name, content, count(*) OVER (PARTITION BY index_name) AS index_size
    FROM messages WHERE content IS NOT NULL
),
members AS (
    SELECT topic, msg_offset, index_name, index_size, unnest(json_keys(content)) AS field_name,
        unnest(json_type(content, '$.*')) AS kind, generate_subscripts(json_keys(content), 1) AS place
    FROM objects
),
fields AS (
    SELECT index_name, index_size, field_name,
        CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type
    FROM members QUALIFY place = max(place) OVER (PARTITION BY topic, msg_offset, field_name)
)
SELECT index_name, field_name, json_type, count(*) AS documents, count(*) / index_size AS coverage,
    count(*) FILTER (json_type <> 'null') OVER (PARTITION BY index_name, field_name) > 1 AS type_conflict
FROM fields GROUP BY index_name, index_size, field_name, json_type
