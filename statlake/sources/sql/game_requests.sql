-- Every game, and every pair of a per-game endpoint and a game with what is known about it.
games AS (
    SELECT league_name, game_id, max(game_date) AS game_date,
           max(try_cast(regexp_extract(season, '^(\d{4})(-\d\d)?$', 1) AS INT)) AS start_year
    FROM master_games WHERE game_id IS NOT NULL GROUP BY ALL
),
game_endpoints AS (
    SELECT *, coalesce(priority = 'high' AND latest_version, false) AS is_core
    FROM endpoints WHERE list_contains(required_params, 'game_id')
),
game_requests AS (
    SELECT e.endpoint_name, e.catalog_pos, e.is_core, g.*,
           EXISTS (FROM game_stats s
                   WHERE s.endpoint_name = e.endpoint_name AND s.league_name = g.league_name
                     AND s.game_id = g.game_id AND s.dataset = 'a') AS in_primary,
           EXISTS (FROM game_stats s
                   WHERE s.endpoint_name = e.endpoint_name AND s.league_name = g.league_name
                     AND s.game_id = g.game_id) AS in_any,
           EXISTS (FROM failed_api_calls f
                   WHERE f.endpoint_prefix = lower(g.league_name || '_' || e.endpoint_name)
                     AND f.id_column IN ('game_id', 'gameid') AND f.id_value = g.game_id) AS failed
    FROM game_endpoints e, games g
)
