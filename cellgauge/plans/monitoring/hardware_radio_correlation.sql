WITH station_users AS (
    SELECT enodeb_name, 'ME=' || enodeb_name AS local_dn, hour_start, sum(rrc_users) AS users
    FROM readings WHERE rrc_users IS NOT NULL GROUP BY ALL
),
station_cpu AS (
    SELECT local_dn, date_trunc('hour', begin_at) AS hour_start, avg(number) AS cpu
    FROM (SELECT DISTINCT * FROM counters WHERE kpi_name = 'Cpu.Load.Pct' AND number IS NOT NULL) GROUP BY ALL
),
fits AS (
    SELECT enodeb_name, count(*) AS paired_hours, avg(users) AS mean_users, avg(cpu) AS mean_cpu,
        corr(cpu, users) AS r, regr_slope(cpu, users) AS slope,
        count(*) >= 6 AND least(max(users) - min(users), max(cpu) - min(cpu)) >= 0.000001 AS telling
    FROM station_users JOIN station_cpu USING (local_dn, hour_start) GROUP BY enodeb_name
)
SELECT enodeb_name, paired_hours, mean_users, mean_cpu,
    IF(telling, r, NULL) AS correlation, IF(telling, slope, NULL) AS cpu_per_user
FROM fits
