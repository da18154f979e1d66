WITH
-- include: replies
,
judged AS (
    SELECT league_name, endpoint_name,
           EXISTS (FROM game_stats s
                   WHERE s.league_name = r.league_name AND s.endpoint_name = r.endpoint_name
                     AND s.game_id = r.p_game AND s.dataset = 'a') AS is_stored,
           bool_or(has_data) OVER (
               PARTITION BY league_name, endpoint_name, p_game ORDER BY fetched_at, response_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS answered
    FROM replies r WHERE p_game IS NOT NULL
)
SELECT league_name, endpoint_name, count(*) AS calls, count(*) FILTER (is_stored) AS already_stored,
       count(*) FILTER (answered AND NOT is_stored) AS already_answered,
       100 * (already_stored + already_answered) / calls AS redundant_pct,
       redundant_pct < 10 AS meets_target
FROM judged GROUP BY league_name, endpoint_name
