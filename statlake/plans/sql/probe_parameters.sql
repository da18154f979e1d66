WITH found AS (
    SELECT league_name, 'game_id' AS param_name, min(game_id) AS lowest,
           count(DISTINCT game_id) AS n
    FROM master_games WHERE season_id LIKE '%2023%' OR season_id LIKE '%2024%' GROUP BY ALL
    UNION ALL SELECT league_name, 'player_id', min(player_id)::VARCHAR, count(DISTINCT player_id)
    FROM master_players WHERE season LIKE '%2024%' GROUP BY ALL
    UNION ALL SELECT league_name, 'team_id', min(team_id)::VARCHAR, count(DISTINCT team_id)
    FROM master_teams GROUP BY ALL
),
wanted AS (
    FROM leagues, (VALUES ('game_id', '0322400000001'), ('player_id', '90001'),
                          ('team_id', '7300000001')) AS fallbacks(param_name, fallback)
)
SELECT league_name, param_name, coalesce(lowest, fallback) AS param_value,
       coalesce(n, 0) AS candidates, coalesce(n, 0) = 0 AS is_fallback
FROM wanted LEFT JOIN found USING (league_name, param_name)
