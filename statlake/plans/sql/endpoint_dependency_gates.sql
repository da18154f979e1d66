WITH RECURSIVE edges AS (
    FROM (SELECT endpoint_name AS name, unnest(dependencies) AS needed FROM endpoints)
    WHERE needed IS NOT NULL
),
-- A chain longer than the catalog must run through a cycle.
chains AS (
    SELECT name AS endpoint_name, needed, 1 AS depth FROM edges
    UNION SELECT c.endpoint_name, e.needed, depth + 1
        FROM chains c JOIN edges e ON e.name = c.needed
    WHERE depth <= (SELECT count(*) FROM endpoints)
),
fed AS (
    SELECT 'game_id' AS master, league_name FROM master_games
    UNION SELECT 'player_id', league_name FROM master_players
    UNION SELECT 'team_id', league_name FROM master_teams
),
filled AS (
    SELECT endpoint_name, league_name FROM endpoints JOIN fed USING (master)
    UNION FROM (SELECT endpoint_name, league_name FROM game_stats
                UNION SELECT endpoint_name, league_name FROM keyed_stats)
    ANTI JOIN (FROM endpoints WHERE master IN ('game_id', 'player_id', 'team_id'))
        USING (endpoint_name)
),
gates AS (
    SELECT l.league_name, e.endpoint_name,
           nullif(coalesce(max(depth), 0), (SELECT count(*) + 1 FROM endpoints))::INT AS stage,
           list_sort(list_distinct(list(if(f.league_name IS NULL, needed, NULL)))) AS blocked_by
    FROM leagues l JOIN endpoints e ON true
    LEFT JOIN chains c USING (endpoint_name)
    LEFT JOIN filled f ON f.league_name = l.league_name AND f.endpoint_name = c.needed
    GROUP BY l.league_name, e.endpoint_name
)
SELECT *, CASE WHEN stage IS NULL THEN 'CYCLE' WHEN len(blocked_by) > 0 THEN 'BLOCKED'
               ELSE 'READY' END AS gate
FROM gates
