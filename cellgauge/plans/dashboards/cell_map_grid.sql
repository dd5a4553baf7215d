SELECT IF(placed, floor(latitude * 20), NULL)::INT AS tile_y, IF(placed, floor(longitude * 20), NULL)::INT AS tile_x,
    count(DISTINCT cell_name) AS cells, count(*) AS readings, sum(IF(isfinite(total_gb), total_gb, 0)) AS total_gb,
    avg((congested_rate >= 20)::INT) FILTER (isfinite(congested_rate)) AS congested_share
FROM (
    SELECT *, abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0) AS placed
    FROM readings
)
GROUP BY ALL
