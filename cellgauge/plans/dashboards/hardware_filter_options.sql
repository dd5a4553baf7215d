WITH marked AS (
    SELECT *, local_dn = 'ME=METROHUB_100001' AS element_selected,
        kpi_name IN ('Cpu.Load.Pct', 'Mem.Used.Pct') AS counter_selected
    FROM hardware_counters
)
SELECT 'local_dn' AS control_name, local_dn AS option_value, count(*) AS row_count, element_selected AS is_selected
FROM marked WHERE counter_selected AND local_dn IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'meas_obj_ldn', meas_obj_ldn, count(*), false
FROM marked WHERE element_selected AND counter_selected AND meas_obj_ldn IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'kpi_name', kpi_name, count(*), counter_selected
FROM marked WHERE element_selected AND kpi_name IS NOT NULL GROUP BY ALL
