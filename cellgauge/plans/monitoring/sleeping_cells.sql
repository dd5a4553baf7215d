WITH idle AS (SELECT * FROM readings WHERE rrc_users = 0 AND total_gb = 0),
active AS (SELECT * FROM readings WHERE rrc_users > 0 AND total_gb > 0 AND isfinite(total_gb))
SELECT idle.cell_name, idle.hour_start, idle.enodeb_name, active.hour_start AS last_active,
    active.rrc_users AS last_users,
    (
        SELECT count(*) FROM active AS sibling
        WHERE sibling.enodeb_name = idle.enodeb_name AND sibling.hour_start = idle.hour_start
    ) AS active_siblings
FROM idle ASOF JOIN active ON active.cell_name = idle.cell_name AND active.hour_start < idle.hour_start
WHERE idle.hour_start <= active.hour_start + INTERVAL 24 HOUR
