WITH
-- include: game_requests
,
placed AS (
    SELECT *, row_number() OVER by_date AS place, lead(game_id) OVER by_date IS NULL AS is_last,
           count(*) FILTER (in_primary) OVER by_date AS stored_before
    FROM game_requests WHERE is_core AND game_date IS NOT NULL
    WINDOW by_date AS (PARTITION BY endpoint_name, league_name ORDER BY game_date, game_id)
)
SELECT endpoint_name, league_name, min_by(game_id, place) AS first_game_id,
       max_by(game_id, place) AS last_game_id, min(game_date) AS first_date,
       max(game_date) AS last_date, count(*) AS games, bool_or(is_last) AS ongoing
FROM placed WHERE NOT in_primary GROUP BY endpoint_name, league_name, stored_before
