SELECT family, sender,
    max(end_at) OVER (
        PARTITION BY family, sender ORDER BY begin_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS gap_start,
    begin_at AS gap_end, floor(epoch(gap_end - gap_start))::BIGINT AS gap_seconds
FROM counters
WHERE sender IS NOT NULL AND end_at > begin_at AND begin_at >= TIMESTAMP '2025-01-01'
QUALIFY gap_start < gap_end
