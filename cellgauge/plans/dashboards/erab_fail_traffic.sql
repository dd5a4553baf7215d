SELECT hour_start,
    sum(coalesce(erab_fail, 0))::BIGINT AS erab_fail,
    sum(coalesce(init_erab_fail, 0))::BIGINT AS init_erab_fail,
    sum(IF(isfinite(dl_gb), dl_gb, 0)) AS dl_gb,
    sum(IF(isfinite(ul_gb), ul_gb, 0)) AS ul_gb,
    sum(IF(isfinite(total_gb), total_gb, 0)) AS total_gb,
    count(*) AS samples
FROM cells WHERE hour_start IS NOT NULL GROUP BY ALL
