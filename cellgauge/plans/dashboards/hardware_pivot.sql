SELECT local_dn, meas_obj_ldn, date_trunc('hour', begin_at) AS hour_start,
    avg(value) FILTER (kpi_name = 'Cpu.Load.Pct') AS cpu_mean,
    max(value) FILTER (kpi_name = 'Cpu.Peak.Pct') AS cpu_peak,
    avg(value) FILTER (kpi_name = 'Mem.Used.Pct') AS mem_mean,
    max(value) FILTER (kpi_name = 'Board.Temp.C') AS temp_max,
    sum(value) FILTER (kpi_name = 'Icmp.Errors') AS icmp_errors
FROM counters
WHERE family = 'hardware' AND begin_at IS NOT NULL
    AND kpi_name IN ('Cpu.Load.Pct', 'Cpu.Peak.Pct', 'Mem.Used.Pct', 'Board.Temp.C', 'Icmp.Errors')
GROUP BY ALL
