WITH
-- include: game_requests
SELECT endpoint_name, league_name, start_year, count(*) AS universe,
       count(*) FILTER (in_primary) AS covered, count(*) FILTER (NOT in_primary) AS missing,
       if(missing = 0, 'complete', 'gaps (' || 100 * covered // universe || '%)') AS verdict
FROM game_requests WHERE is_core GROUP BY endpoint_name, league_name, start_year
