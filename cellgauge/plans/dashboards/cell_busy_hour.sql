SELECT cell_name, report_day, hour_start AS busy_hour, total_gb AS busy_gb, rrc_users,
    IF(isfinite(prb_load_dl), prb_load_dl, NULL) AS prb_load_dl,
    IF(isfinite(dl_user_kbps), dl_user_kbps, NULL) AS dl_user_kbps,
    count(*) OVER cell_day AS readings, sum(total_gb) OVER cell_day AS day_gb,
    total_gb / nullif(sum(total_gb) OVER cell_day, 0) AS busy_share
FROM readings WHERE isfinite(total_gb)
WINDOW cell_day AS (PARTITION BY cell_name, report_day)
QUALIFY row_number() OVER (cell_day ORDER BY total_gb DESC, hour_start) = 1
