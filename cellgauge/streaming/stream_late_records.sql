SELECT DISTINCT record_id, node_id, begin_at,
    max(begin_at) OVER (
        PARTITION BY node_id ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ) AS high_water,
    floor(epoch(high_water - begin_at))::BIGINT AS behind_seconds
FROM counters WHERE node_id IS NOT NULL AND begin_at IS NOT NULL
QUALIFY begin_at + INTERVAL 1 HOUR < high_water
