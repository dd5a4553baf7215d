WITH congested AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY cell_name ORDER BY hour_start)) AS episode
    FROM readings WHERE isfinite(congested_rate) AND congested_rate >= 20
)
SELECT cell_name, min(hour_start) AS start_hour, max(hour_start) + INTERVAL 1 HOUR AS end_hour,
    count(*) AS duration_hours, max(congested_rate) AS peak_rate,
    first(hour_start ORDER BY congested_rate DESC, hour_start) AS peak_hour,
    sum(coalesce(rrc_users, 0))::BIGINT AS user_hours
FROM congested GROUP BY cell_name, episode HAVING count(*) >= 2
