SELECT station AS enodeb_name, avg(coalesce(rate, 0)) AS mean_sr, min(coalesce(rate, 0)) AS min_sr,
    count(*) AS samples, count(*) - count(rate) AS filled_samples
FROM (SELECT station, IF(isfinite(call_setup_sr), call_setup_sr, NULL) AS rate FROM cells)
GROUP BY ALL
