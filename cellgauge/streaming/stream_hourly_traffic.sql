WITH reports AS (
    SELECT event_time, content ->> 'eNodeB Name' AS station,
        list_transform(
            json_extract(content, [
                '$."FT_4G/LTE DL TRAFFIC VOLUME (GBYTES)"',
                '$."FT_4G/LTE UL TRAFFIC VOLUME (GBYTES)"',
                '$."FT_4G/LTE CONGESTED CELLS RATE"'
            ]),
            lambda measure: coalesce(TRY_CAST(measure::VARCHAR AS DOUBLE), 0)
        ) AS measures
    FROM messages WHERE topic = 'csv' AND event_time IS NOT NULL
)
SELECT date_trunc('hour', event_time) AS hour_start, coalesce(station, 'N/A') AS enodeb_name, count(*) AS messages,
    sum(measures[1]) AS dl_gb, sum(measures[2]) AS ul_gb, max(measures[3]) AS peak_congestion
FROM reports GROUP BY ALL
