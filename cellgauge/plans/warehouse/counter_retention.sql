WITH aged AS (
    SELECT feed, coalesce(end_at, arrived_at) AS ages_from, ages_from >= TIMESTAMP '2025-03-06 06:00' AS kept
    FROM counters WHERE family = 'radio'
)
SELECT feed, ages_from::DATE AS end_day, count(*) FILTER (kept) AS kept_rows,
    count(*) FILTER (NOT kept) AS purged_rows, min(ages_from) FILTER (kept) AS oldest_kept
FROM aged GROUP BY ALL
