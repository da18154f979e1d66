WITH corrected AS (
    SELECT *, round(minutes_played::VARCHAR::DECIMAL(38, 20), 1) AS minutes
    FROM player_game_logs
    WHERE player_id IS NOT NULL AND season IS NOT NULL AND game_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY league_name, player_id, season, game_id
        ORDER BY data_collected_date DESC NULLS LAST, minutes_played DESC NULLS LAST) = 1
)
SELECT league_name, player_id, season, count(*) AS games_played,
       sum(minutes)::DOUBLE AS total_minutes, sum(minutes)::DOUBLE / count(*) AS mean_minutes,
       NOT EXISTS (FROM keyed_stats k
                   WHERE k.endpoint_name = 'PlayerSplitsDashboard' AND k.dataset = 'a'
                     AND k.league_name = c.league_name AND k.player_id = c.player_id
                     AND k.season = c.season) AS needs_dashboard
FROM corrected c WHERE minutes > 0
GROUP BY league_name, player_id, season
HAVING count(*) >= 5 AND sum(minutes) >= 15 * count(*)
