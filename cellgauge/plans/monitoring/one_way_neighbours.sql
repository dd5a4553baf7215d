WITH samples AS (
    SELECT node_id, split_part(split_part(meas_obj_ldn, ',Peer=', 2), ',', 1) AS peer, kpi_name, number FROM counters
    WHERE kpi_name IN ('Ho.Out.Att', 'Ho.Out.Succ') AND begin_at IS NOT NULL AND number IS NOT NULL
        AND peer NOT IN ('', node_id)
    QUALIFY row_number() OVER (
        PARTITION BY node_id, meas_obj_ldn, kpi_name, begin_at ORDER BY arrived_at DESC, record_id DESC
    ) = 1
),
used AS (
    SELECT node_id, peer, sum(IF(kpi_name = 'Ho.Out.Att', number, 0)) AS attempts,
        sum(IF(kpi_name = 'Ho.Out.Succ', number, 0)) AS successes
    FROM samples GROUP BY ALL HAVING attempts > 0
)
SELECT out.node_id, out.peer, out.attempts, out.successes / out.attempts AS success_ratio, count(*) AS peer_relations
FROM used AS out JOIN used AS onward ON onward.node_id = out.peer
WHERE out.attempts >= 50
GROUP BY ALL HAVING NOT bool_or(onward.peer = out.node_id)
