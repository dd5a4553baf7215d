WITH poor AS (SELECT DISTINCT * FROM cells WHERE isfinite(call_setup_sr) AND call_setup_sr < 99),
overload AS (SELECT DISTINCT * FROM counters WHERE kpi_name = 'Cpu.Load.Pct' AND number > 80)
SELECT row_id, enodeb_name, cell_name, hour_start, call_setup_sr, count(*) AS overloads, max(number) AS peak_cpu
FROM poor JOIN overload ON local_dn = 'ME=' || enodeb_name AND date_trunc('hour', begin_at) = hour_start
GROUP BY ALL
