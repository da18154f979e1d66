WITH
-- include: game_requests
SELECT endpoint_name, league_name, game_id, game_date,
       row_number() OVER (PARTITION BY endpoint_name, league_name
                          ORDER BY game_date DESC NULLS FIRST, game_id DESC) AS work_rank
FROM game_requests WHERE is_core AND NOT in_any AND NOT failed
