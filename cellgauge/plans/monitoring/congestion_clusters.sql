WITH RECURSIVE hot AS (
    SELECT cell_name, radians(latitude) AS north, radians(longitude) AS east,
        count(*) FILTER (isfinite(congested_rate) AND congested_rate >= 20) OVER cell AS congested_hours
    FROM readings WINDOW cell AS (PARTITION BY cell_name)
    QUALIFY congested_hours >= 3 AND hour_start = max(hour_start)
        FILTER (abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)) OVER cell
),
links AS (
    SELECT a.cell_name AS one, b.cell_name AS other
    FROM hot AS a JOIN hot AS b ON b.north BETWEEN a.north - 0.001 AND a.north + 0.001
    WHERE pow(sin((a.north - b.north) / 2), 2) + cos(a.north) * cos(b.north) * pow(sin((a.east - b.east) / 2), 2)
        <= pow(sin(1500 / 6371000 / 2), 2)
),
reach AS (
    SELECT one, other FROM links
    UNION
    SELECT reach.one, links.other FROM reach JOIN links ON links.one = reach.other
),
clusters AS (SELECT one AS cell_name, min(other) AS cluster_id FROM reach GROUP BY ALL)
SELECT cell_name, congested_hours, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_cells,
    sum(congested_hours) OVER (PARTITION BY cluster_id)::BIGINT AS cluster_hours
FROM hot JOIN clusters USING (cell_name)
