WITH handovers AS (
    SELECT station, 'X2' AS iface, coalesce(x2_ho_succ, 0) AS succ, coalesce(x2_ho_fail, 0) AS fail FROM cells
    UNION ALL
    SELECT station, 'S1', coalesce(s1_ho_succ, 0), coalesce(s1_ho_fail, 0) FROM cells
)
SELECT IF(station IS NULL, 'network', 'enodeb') AS grain, station AS enodeb_name, iface,
    sum(succ)::BIGINT AS succ, sum(fail)::BIGINT AS fail,
    sum(succ) / nullif(sum(succ) + sum(fail), 0) AS success_ratio
FROM handovers GROUP BY GROUPING SETS ((station, iface), (iface))
