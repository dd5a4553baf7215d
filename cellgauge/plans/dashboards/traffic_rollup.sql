WITH named AS (
    SELECT report_day, coalesce(frequency_band, 'N/A') AS band, station, cell_name,
        IF(isfinite(total_gb), total_gb, 0) AS gb
    FROM readings
),
nodes AS (
    SELECT report_day, band, station, cell_name, 3 - bit_count(grouping(band, station, cell_name)) AS depth,
        sum(gb) AS total_gb, count(*) AS readings, count(DISTINCT cell_name) AS cells
    FROM named GROUP BY report_day, ROLLUP (band, station, cell_name)
)
SELECT node.report_day, ['network', 'band', 'enodeb', 'cell'][node.depth + 1] AS grain,
    node.band AS frequency_band, node.station AS enodeb_name, node.cell_name,
    node.total_gb, node.readings, node.cells, node.total_gb / nullif(parent.total_gb, 0) AS parent_share
FROM nodes AS node
LEFT JOIN nodes AS parent ON parent.report_day = node.report_day AND parent.depth = node.depth - 1
    AND coalesce(parent.band = node.band, true) AND coalesce(parent.station = node.station, true)
