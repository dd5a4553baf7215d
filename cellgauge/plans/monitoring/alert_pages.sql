WITH samples AS (
    SELECT sender, meas_obj_ldn, kpi_name, begin_at, number FROM counters
    WHERE sender <> '' AND meas_obj_ldn <> '' AND kpi_name <> '' AND begin_at IS NOT NULL AND number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sender, meas_obj_ldn, kpi_name, begin_at ORDER BY arrived_at DESC, record_id DESC
    ) = 1
),
checks AS (
    SELECT *, (comparator = '>' AND number > threshold) OR (comparator = '<' AND number < threshold) AS breach
    FROM samples JOIN alert_rules USING (kpi_name)
    WHERE is_enabled AND coalesce(applies_to = sender, true)
),
marked AS (
    SELECT *, lag(breach) OVER series AND begin_at <= lag(begin_at) OVER series + INTERVAL 15 MINUTE AS continues
    FROM checks WINDOW series AS (PARTITION BY rule_id, sender, meas_obj_ldn ORDER BY begin_at)
),
runs AS (
    SELECT *, max(IF(continues, NULL, begin_at)) OVER series AS first_begin
    FROM marked WHERE breach WINDOW series AS (PARTITION BY rule_id, sender, meas_obj_ldn ORDER BY begin_at)
),
alerts AS (
    SELECT sender, meas_obj_ldn, first_begin, max(begin_at) AS last_begin, severity
    FROM runs GROUP BY rule_id, sender, meas_obj_ldn, first_begin, severity, min_periods
    HAVING count(*) >= min_periods
),
openings AS (
    SELECT DISTINCT sender, first_begin AS opened_at FROM alerts
    WHERE NOT EXISTS (
        SELECT 1 FROM alerts AS earlier
        WHERE earlier.sender = alerts.sender AND earlier.first_begin < alerts.first_begin
            AND earlier.last_begin + INTERVAL 15 MINUTE >= alerts.first_begin
    )
)
SELECT alerts.sender, opened_at, max(last_begin) AS last_breach,
    last(severity ORDER BY list_position(['minor', 'major', 'critical'], severity) NULLS FIRST, severity) AS severity,
    count(*) AS alerts, count(DISTINCT meas_obj_ldn) AS objects
FROM alerts ASOF JOIN openings ON openings.sender = alerts.sender AND first_begin >= opened_at
GROUP BY ALL
