SELECT kpi_name, count(*) AS record_count, count(*) - count(value) AS unreadable,
    count(value) - count(whole_value) AS lost,
    count(*) FILTER (value <> whole_value) AS truncated, count(*) FILTER (value = whole_value) AS unchanged,
    coalesce(sum(value), 0) AS true_sum, coalesce(sum(whole_value), 0)::BIGINT AS published_sum
FROM (SELECT DISTINCT record_id, kpi_name, value, whole_value FROM counters WHERE feed = 'gzip')
GROUP BY ALL
