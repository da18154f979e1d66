WITH
-- include: replies
,
listed AS (
    SELECT master, league_name, fetched_at,
           cells[coalesce(if(master = 'player_id', list_position(names, 'personid'), NULL),
                          list_position(names, replace(master, '_', '')),
                          list_position(names, 'id'))] AS entity_id
    FROM dataset_rows JOIN endpoints USING (endpoint_name)
    WHERE master IN ('game_id', 'player_id', 'team_id')
    QUALIFY dataset_pos = min(dataset_pos) OVER (PARTITION BY response_id)
),
known AS (
    SELECT 'game_id' AS master, league_name, game_id AS entity_id, 1 AS hit FROM master_games
    UNION SELECT 'player_id', league_name, player_id::VARCHAR, 1 FROM master_players
    UNION SELECT 'team_id', league_name, team_id::VARCHAR, 1 FROM master_teams
)
SELECT master, league_name, entity_id, count(*) AS listed_rows, max(fetched_at) AS last_fetched_at,
       count(hit) = 0 AS is_new
FROM listed LEFT JOIN known USING (master, league_name, entity_id)
WHERE entity_id IS NOT NULL GROUP BY ALL
