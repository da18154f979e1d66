WITH
-- include: game_requests
SELECT DISTINCT e.endpoint_name, g.league_name, g.game_id
FROM game_endpoints e, master_games g
WHERE e.is_core AND regexp_full_match(g.season, '202[0-4](-\d\d)?')
  AND NOT EXISTS (FROM game_stats s
                  WHERE s.endpoint_name = e.endpoint_name AND s.league_name = g.league_name
                    AND s.game_id = g.game_id AND s.dataset = 'a')
