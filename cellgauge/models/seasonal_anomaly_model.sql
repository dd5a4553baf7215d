WITH traffic AS (
    SELECT cell_name, hour_start, total_gb, ln(1 + total_gb) AS y, hour(hour_start) AS clock,
        hour_start < TIMESTAMP '2025-03-11' AS training
    FROM readings WHERE isfinite(total_gb) AND total_gb >= 0
),
levels AS (SELECT cell_name, clock, median(y) AS level FROM traffic WHERE training GROUP BY ALL HAVING count(*) >= 3),
spreads AS (
    SELECT cell_name, greatest(1.4826 * median(abs(y - level)), 0.05) AS spread
    FROM traffic JOIN levels USING (cell_name, clock) WHERE training GROUP BY ALL
)
SELECT cell_name, hour_start, total_gb, exp(level) - 1 AS expected_gb, (y - level) / spread AS score,
    abs(score) > 3.5 AS is_anomaly
FROM traffic LEFT JOIN levels USING (cell_name, clock) LEFT JOIN spreads USING (cell_name) WHERE NOT training
