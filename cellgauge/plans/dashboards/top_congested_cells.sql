WITH rates AS (
    SELECT hour_start, station AS enodeb_name, coalesce(cell_name, 'N/A') AS cell_name,
        avg(IF(isfinite(congested_rate), congested_rate, 0)) AS mean_rate, count(*) AS samples
    FROM cells WHERE hour_start IS NOT NULL GROUP BY ALL
)
SELECT hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY round(mean_rate, 6) DESC, cell_name, enodeb_name)::INT
        AS rank_no,
    enodeb_name, cell_name, mean_rate, samples
FROM rates QUALIFY rank_no <= 10
