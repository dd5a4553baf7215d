WITH stations AS (
    SELECT station AS enodeb_name, avg(coalesce(rrc_users, 0)) AS mean_users,
        max(coalesce(rrc_users, 0)) AS peak_users, count(*) AS samples
    FROM cells GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY mean_users DESC, enodeb_name)::INT AS rank_no, *
FROM stations QUALIFY rank_no <= 30
