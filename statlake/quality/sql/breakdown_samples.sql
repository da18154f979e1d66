WITH games AS (
    SELECT DISTINCT league_name,
           CASE WHEN EXISTS (FROM game_stats s
                             WHERE s.endpoint_name = 'GameBoxBasicV3'
                               AND s.league_name = g.league_name AND s.game_id = g.game_id)
                    THEN 'collected'
                WHEN EXISTS (FROM failed_api_calls
                             WHERE endpoint_prefix = lower(g.league_name) || '_gameboxbasicv3'
                               AND id_column IN ('game_id', 'gameid') AND id_value = g.game_id)
                    THEN 'failed'
                ELSE 'never_attempted' END AS category,
           game_id
    FROM master_games g WHERE game_id IS NOT NULL
)
SELECT *, row_number() OVER (PARTITION BY league_name, category ORDER BY game_id)::INT
    AS sample_pos,
       count(*) OVER (PARTITION BY league_name, category) AS category_size
FROM games
QUALIFY sample_pos <= if(category = 'never_attempted', 10, 5)
