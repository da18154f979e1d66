WITH kept AS (
    SELECT DISTINCT * FROM game_stats
    QUALIFY data_collected_date IS NOT DISTINCT FROM
        max(data_collected_date) OVER (PARTITION BY league_name, endpoint_name, dataset, game_id)
)
FROM (SELECT league_name, endpoint_name, dataset, game_id, max(data_collected_date) AS kept_at,
             count(DISTINCT [data_collected_date]) AS collections, count(*) AS rows_before
      FROM game_stats GROUP BY ALL)
JOIN (SELECT league_name, endpoint_name, dataset, game_id, count(*) AS rows_after,
             sum(points)::BIGINT AS points_after
      FROM kept GROUP BY ALL)
    USING (league_name, endpoint_name, dataset, game_id)
