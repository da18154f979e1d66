WITH games AS (
    FROM master_games
    WHERE season_type = 'Regular Season' AND regexp_full_match(season, '\d{4}(-\d\d)?')
      AND game_id IS NOT NULL AND game_date IS NOT NULL AND home_points - away_points IS NOT NULL
      AND home_team_id <> away_team_id
    QUALIFY row_number() OVER (PARTITION BY league_name, game_id ORDER BY game_date DESC,
        home_points DESC, away_points DESC, home_team_id DESC, away_team_id DESC, season DESC) = 1
),
sides AS (
    SELECT league_name, season, game_date, game_id, unnest([home_team_id, away_team_id]) AS team_id,
           unnest([home_points - away_points, away_points - home_points]) AS margin
    FROM games
),
records AS (
    SELECT league_name, season, standing_date, team_id, count(*) AS games,
           count(*) FILTER (margin > 0) AS wins, count(*) FILTER (margin < 0) AS losses,
           sum(margin)::BIGINT AS point_diff,
           list(sign(margin) ORDER BY game_date DESC, game_id DESC) AS results
    FROM sides
    JOIN (SELECT DISTINCT league_name, season, game_date AS standing_date FROM games)
        USING (league_name, season)
    WHERE game_date <= standing_date GROUP BY ALL
)
SELECT * EXCLUDE (results),
       results[1] * coalesce(list_position(
           list_transform(results, lambda r: r = results[1]), false) - 1, games) AS streak,
       (rank() OVER (PARTITION BY league_name, season, standing_date
                     ORDER BY wins / games DESC, point_diff DESC))::INT AS position
FROM records
