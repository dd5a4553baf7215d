WITH reports AS (
    SELECT DISTINCT feed, source_file, arrived_at, end_at, floor(epoch(arrived_at - end_at))::BIGINT AS lag
    FROM counters WHERE end_at IS NOT NULL
)
SELECT feed, arrived_at::DATE AS arrival_day, count(*) AS reports, count(*) FILTER (lag > 900) AS late_reports,
    quantile_disc(lag, 0.5) AS lag_p50, quantile_disc(lag, 0.95) AS lag_p95, quantile_disc(lag, 0.99) AS lag_p99,
    max(lag) AS lag_max
FROM reports GROUP BY ALL
