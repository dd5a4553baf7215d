WITH phrases(search_no, phrase, n_phrases) AS (
    VALUES (1, ' metrohub ', 2), (1, ' cpu load ', 2), (2, ' enb 100001 ', 2), (2, ' ho out ', 2),
        (3, ' l1800 ', 2), (3, ' fdd ', 2), (4, ' unknown ', 1), (5, ' abri été ', 1)
), fields AS (
    SELECT index_name, msg_offset, event_time, member.key AS name, member.value ->> '$' AS text
    FROM messages, json_each(content) AS member
    WHERE member.type = 'VARCHAR' AND member.key <> 'kafka_topic'
    UNION ALL
    SELECT index_name, msg_offset, event_time, 'message', msg_value FROM messages WHERE content IS NULL
    UNION ALL
    SELECT index_name, msg_offset, event_time, 'kafka_topic', topic FROM messages
)
SELECT search_no, index_name, msg_offset, event_time, string_agg(DISTINCT name, '|' ORDER BY name) AS matched_fields
FROM fields JOIN phrases
    ON contains(' ' || lower(array_to_string(regexp_extract_all(text, '[\pL\pN]+'), ' ')) || ' ', phrase)
GROUP BY search_no, index_name, msg_offset, event_time, n_phrases
HAVING count(DISTINCT phrase) = n_phrases
