WITH loads AS (
    SELECT content ->> 'localDn' AS local_dn, TRY_CAST((content -> 'kpiValue')::VARCHAR AS DOUBLE) AS cpu,
        time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM messages WHERE topic = 'xmlhard' AND (content ->> 'kpiName') = 'Cpu.Load.Pct' AND event_time IS NOT NULL
)
SELECT local_dn, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS samples, avg(cpu) AS mean_cpu, max(cpu) AS max_cpu
FROM loads WHERE local_dn IS NOT NULL AND isfinite(cpu) GROUP BY ALL
