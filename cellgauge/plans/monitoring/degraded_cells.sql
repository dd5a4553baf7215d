WITH cell_days AS (
    SELECT cell_name, report_day, sum(init_erab_fail)::BIGINT AS failures,
        (sum(init_erab_fail) + sum(init_erab_succ))::BIGINT AS attempts
    FROM readings WHERE init_erab_fail >= 0 AND init_erab_succ >= 0 GROUP BY ALL
),
compared AS (
    SELECT own.report_day, own.cell_name, own.attempts, own.failures / own.attempts AS fail_ratio,
        sum(base.attempts)::BIGINT AS base_attempts, sum(base.failures) / nullif(sum(base.attempts), 0) AS base_ratio
    FROM cell_days AS own
    JOIN cell_days AS base ON base.cell_name = own.cell_name AND own.report_day - base.report_day BETWEEN 1 AND 7
    WHERE own.attempts >= 100 GROUP BY ALL
)
SELECT report_day,
    row_number() OVER (PARTITION BY report_day ORDER BY fail_ratio - base_ratio DESC, cell_name)::INT AS rank_no,
    cell_name, attempts, fail_ratio, base_attempts, base_ratio
FROM compared WHERE base_attempts >= 100 AND fail_ratio > base_ratio
QUALIFY rank_no <= 20
