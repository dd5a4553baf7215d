WITH RECURSIVE samples AS (
    SELECT node_id, split_part(split_part(meas_obj_ldn, ',Peer=', 2), ',', 1) AS peer, kpi_name, number FROM counters
    WHERE kpi_name IN ('Ho.Out.Att', 'Ho.Out.Succ') AND begin_at IS NOT NULL AND number IS NOT NULL
        AND peer NOT IN ('', node_id)
    QUALIFY row_number() OVER (
        PARTITION BY node_id, meas_obj_ldn, kpi_name, begin_at ORDER BY arrived_at DESC, record_id DESC
    ) = 1
),
poor AS (
    SELECT least(node_id, peer) AS one, greatest(node_id, peer) AS other,
        sum(IF(kpi_name = 'Ho.Out.Att', number, 0)) AS attempts,
        sum(IF(kpi_name = 'Ho.Out.Succ', number, 0)) AS successes
    FROM samples GROUP BY ALL HAVING attempts >= 50 AND successes / nullif(attempts, 0) < 0.9
),
links AS (SELECT one, other FROM poor UNION ALL SELECT other, one FROM poor),
reach AS (
    SELECT one, other FROM links
    UNION
    SELECT reach.one, links.other FROM reach JOIN links ON links.one = reach.other
)
SELECT one AS node_id, (SELECT count(*) FROM links WHERE links.one = reach.one) AS poor_links,
    min(other) AS zone_id, count(*) AS zone_nodes
FROM reach GROUP BY one
