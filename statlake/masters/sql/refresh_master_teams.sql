WITH
-- include: replies
,
-- include: listings
,
batch AS (
    SELECT team_id, league_name, full_name, abbreviation, city, year_founded,
           TIMESTAMP '2026-03-01' AS run_at
    FROM listed_teams
    QUALIFY team_id IS NULL OR age = min(age) OVER (PARTITION BY league_name, team_id)
)
SELECT b.* EXCLUDE (run_at), data_source, run_at AS last_updated, created_at, run_at AS updated_at
FROM master_teams JOIN batch b USING (league_name, team_id)
UNION ALL SELECT * EXCLUDE (run_at), 'stats_api', run_at, run_at, run_at
FROM batch ANTI JOIN master_teams USING (league_name, team_id)
UNION ALL SELECT team_id, league_name, full_name, abbreviation, city, year_founded, data_source,
                 last_updated, created_at, updated_at
FROM master_teams ANTI JOIN batch USING (league_name, team_id)
