WITH
-- include: replies
,
-- include: game_requests
,
tried AS (
    SELECT league_name, endpoint_name, p_game AS game_id,
           bool_or(response_id IN (SELECT response_id FROM datasets
                                   WHERE dataset_pos = 0 AND row_count > 0)) AS answered
    FROM replies GROUP BY ALL
)
SELECT league_name, endpoint_name, count(game_id) AS missing_at_start,
       count(*) FILTER (answered) AS filled, count(*) FILTER (NOT answered) AS tried_only,
       count(game_id) FILTER (answered IS NULL) AS untouched
FROM (SELECT DISTINCT league_name, endpoint_name FROM master_games, game_endpoints)
LEFT JOIN (FROM game_requests WHERE NOT in_primary) USING (league_name, endpoint_name)
LEFT JOIN tried USING (league_name, endpoint_name, game_id)
GROUP BY ALL
