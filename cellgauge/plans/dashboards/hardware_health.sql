SELECT local_dn, kpi_name, date_trunc('hour', begin_at) AS hour_start,
    count(value) AS samples, avg(value) AS mean_value, max(value) AS max_value
FROM counters
WHERE family = 'hardware' AND kpi_name IN ('Cpu.Load.Pct', 'Mem.Used.Pct', 'Icmp.Errors')
    AND begin_at >= TIMESTAMP '2025-03-03' AND begin_at < TIMESTAMP '2025-03-13'
GROUP BY ALL
