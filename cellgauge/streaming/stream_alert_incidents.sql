WITH accepted AS (
    SELECT local_dn, meas_obj_ldn, begin_at, number AS cpu FROM counters
    WHERE kpi_name = 'Cpu.Load.Pct' AND local_dn <> '' AND meas_obj_ldn <> ''
        AND begin_at IS NOT NULL AND number IS NOT NULL
    QUALIFY coalesce(begin_at > max(begin_at) OVER (
        PARTITION BY local_dn, meas_obj_ldn ORDER BY arrived_at, record_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
),
closings AS (
    SELECT *, min(IF(cpu < 70, begin_at, NULL))
        OVER (PARTITION BY local_dn, meas_obj_ldn ORDER BY begin_at DESC) AS closed_at
    FROM accepted
),
openings AS (
    SELECT *, min(IF(cpu > 80, begin_at, NULL)) OVER (PARTITION BY local_dn, meas_obj_ldn, closed_at) AS opened_at
    FROM closings
)
SELECT local_dn, meas_obj_ldn, opened_at, closed_at, count(*) AS samples, max(cpu) AS peak_cpu
FROM openings WHERE begin_at >= opened_at AND cpu >= 70 GROUP BY ALL
