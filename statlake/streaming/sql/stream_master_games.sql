WITH
-- include: replies
,
-- include: listings
SELECT league_name, game_id, p_season AS season, game_date, figures[3] AS home_points,
       figures[4] AS away_points, min(fetched_at) OVER game AS created_at,
       max(fetched_at) OVER game AS updated_at
FROM listed_games WHERE game_id IS NOT NULL
WINDOW game AS (PARTITION BY league_name, game_id)
QUALIFY age = min(age) OVER game
