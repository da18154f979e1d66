WITH scores AS (
    SELECT league_name, game_id, team_id, max(points) AS master_points
    FROM (SELECT league_name, game_id, unnest([home_team_id, away_team_id]) AS team_id,
                 unnest([home_points, away_points]) AS points FROM master_games)
    WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
),
box AS (
    SELECT DISTINCT * FROM game_stats WHERE endpoint_name = 'GameBoxBasicV3' AND dataset = 'a'
    QUALIFY data_collected_date IS NOT DISTINCT FROM
        max(data_collected_date) OVER (PARTITION BY league_name, game_id)
)
SELECT league_name, game_id, team_id, master_points, count(dataset) AS box_rows,
       if(box_rows > 0, coalesce(sum(points), 0), NULL)::BIGINT AS box_points,
       CASE WHEN box_rows = 0 THEN 'no_box' WHEN box_points = master_points THEN 'match'
            ELSE 'differs' END AS verdict
FROM scores LEFT JOIN box USING (league_name, game_id, team_id)
GROUP BY league_name, game_id, team_id, master_points
