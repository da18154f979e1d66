WITH corrected AS (
    FROM player_game_logs WHERE COLUMNS(['player_id', 'season', 'game_id']) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY league_name, player_id, season, game_id
        ORDER BY data_collected_date DESC NULLS LAST, points DESC NULLS LAST,
                 minutes_played DESC NULLS LAST, rebounds DESC NULLS LAST,
                 assists DESC NULLS LAST) = 1
),
totals AS (
    SELECT league_name, player_id, season, count(*) FILTER (minutes_played > 0) AS games_played,
           sum(coalesce(minutes_played, 0)) AS minutes_played,
           sum(coalesce(points, 0))::BIGINT AS points,
           sum(coalesce(rebounds, 0))::BIGINT AS rebounds,
           sum(coalesce(assists, 0))::BIGINT AS assists
    FROM corrected GROUP BY ALL
),
dashboards AS (
    SELECT league_name, player_id, season, coalesce(points, 0) AS dashboard_points
    FROM keyed_stats WHERE endpoint_name = 'PlayerSplitsDashboard' AND dataset = 'a'
    QUALIFY row_number() OVER (
        PARTITION BY league_name, player_id, season
        ORDER BY data_collected_date DESC NULLS LAST, points DESC NULLS LAST) = 1
)
SELECT *, CASE sign(dashboard_points - points) WHEN 0 THEN 'match' WHEN -1 THEN 'dashboard_behind'
               WHEN 1 THEN 'logs_behind' ELSE 'no_dashboard' END AS verdict
FROM totals LEFT JOIN dashboards USING (league_name, player_id, season)
