WITH rates AS (
    SELECT hour_start, station, IF(isfinite(rrc_sr), rrc_sr, 0) AS success,
        IF(isfinite(rrc_congestion_rate), rrc_congestion_rate, 0) AS congestion
    FROM cells WHERE hour_start IS NOT NULL
)
SELECT hour_start, 'enodeb' AS grain, station AS enodeb_name,
    avg(success) AS mean_rrc_sr, avg(congestion) AS mean_congestion, count(*) AS samples
FROM rates GROUP BY hour_start, station
UNION ALL
SELECT hour_start, 'network', NULL, avg(success), avg(congestion), count(*) FROM rates GROUP BY hour_start
