WITH
-- include: game_requests
,
marked AS (
    SELECT *, NOT EXISTS (FROM game_stats s
                          WHERE s.endpoint_name = r.endpoint_name AND s.league_name = r.league_name
                            AND s.dataset = 'a') AS first_run
    FROM game_requests r
)
SELECT league_name, endpoint_name, game_id,
       row_number() OVER (PARTITION BY league_name, endpoint_name ORDER BY game_id)::INT
           AS batch_pos,
       first_run
FROM marked WHERE first_run OR NOT (in_primary OR failed)
QUALIFY batch_pos <= if(first_run, 100, 1000)
