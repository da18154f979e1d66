WITH
-- include: latest_collections
,
player_rows AS (FROM latest_rows WHERE dataset = 'a' AND player_id IS NOT NULL),
lines AS (
    FROM player_rows WHERE endpoint_name = 'GameBoxBasicV3'
    QUALIFY row_number() OVER (PARTITION BY league_name, game_id, player_id ORDER BY
        points DESC, rebounds DESC, assists DESC, turnovers DESC, team_id DESC, time_played DESC) = 1
),
ratings AS (
    SELECT league_name, game_id, player_id,
           max(rating) FILTER (endpoint_name = 'GameBoxAdvancedV3') AS advanced_rating,
           max(rating) FILTER (endpoint_name = 'GameBoxMotionV3') AS motion_rating
    FROM player_rows GROUP BY ALL
),
games AS (
    FROM master_games
    QUALIFY row_number() OVER (PARTITION BY league_name, game_id ORDER BY game_date DESC,
        home_points DESC, away_points DESC, home_team_id DESC, away_team_id DESC, season DESC) = 1
),
players AS (
    SELECT league_name, player_id, max(nullif(trim(player_name, ' '), '')) AS player_name
    FROM master_players GROUP BY ALL
)
SELECT league_name, game_id, player_id, player_name, team_id, game_date, season,
       CASE team_id WHEN home_team_id THEN true WHEN away_team_id THEN false END AS at_home,
       CASE at_home WHEN true THEN away_team_id WHEN false THEN home_team_id END AS opponent_id,
       CASE at_home WHEN true THEN home_points > away_points
                    WHEN false THEN away_points > home_points END AS won,
       try_cast(regexp_extract(time_played, '^(\d+):\d\d$', 1) AS DOUBLE)
           + try_cast(right(time_played, 2) AS DOUBLE) / 60 AS minutes_played,
       points, rebounds, assists, turnovers, advanced_rating, motion_rating,
       avg(points) FILTER (game_date IS NOT NULL) OVER (
           PARTITION BY league_name, player_id, game_date IS NULL ORDER BY game_date, game_id
           ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS recent_points
FROM lines JOIN ratings USING (league_name, game_id, player_id)
LEFT JOIN games USING (league_name, game_id) LEFT JOIN players USING (league_name, player_id)
