WITH
-- include: replies
,
-- include: listings
,
batch AS (
    SELECT player_id, league_name, p_season AS season, player_name, team_id, weight, from_year,
           to_year, TIMESTAMP '2026-03-01' AS run_at
    FROM listed_players
    QUALIFY player_id IS NULL OR p_season IS NULL
         OR age = min(age) OVER (PARTITION BY league_name, player_id, p_season)
)
SELECT b.* EXCLUDE (run_at), college, data_source, run_at AS last_updated, created_at,
       run_at AS updated_at
FROM master_players JOIN batch b USING (league_name, player_id, season)
UNION ALL SELECT * EXCLUDE (run_at), NULL, 'stats_api', run_at, run_at, run_at
FROM batch ANTI JOIN master_players USING (league_name, player_id, season)
UNION ALL SELECT player_id, league_name, season, player_name, team_id, weight, from_year, to_year,
                 college, data_source, last_updated, created_at, updated_at
FROM master_players ANTI JOIN batch USING (league_name, player_id, season)
