WITH
-- include: game_requests
,
counted AS (
    SELECT l.league_name, e.endpoint_name, count(r.game_id) AS universe,
           (SELECT count(DISTINCT game_id) FROM game_stats s
            WHERE s.league_name = l.league_name AND s.endpoint_name = e.endpoint_name)
                AS stored_ids,
           (SELECT count(DISTINCT id_value) FROM failed_api_calls
            WHERE endpoint_prefix = lower(l.league_name || '_' || e.endpoint_name)
              AND id_column IN ('game_id', 'gameid')) AS failed_ids,
           count(*) FILTER (in_any) AS collected,
           count(*) FILTER (r.failed AND NOT in_any) AS failed,
           count(*) FILTER (NOT r.failed AND NOT in_any) AS never_attempted
    FROM leagues l JOIN game_endpoints e ON true
    LEFT JOIN game_requests r ON r.league_name = l.league_name AND r.endpoint_name = e.endpoint_name
    GROUP BY l.league_name, e.endpoint_name
)
SELECT *, failed + never_attempted AS left_to_pull,
       floor(1000 * collected / nullif(universe, 0) + 0.5) / 10 AS collected_pct,
       floor(1000 * failed / nullif(universe, 0) + 0.5) / 10 AS failed_pct,
       floor(1000 * never_attempted / nullif(universe, 0) + 0.5) / 10 AS never_pct
FROM counted
