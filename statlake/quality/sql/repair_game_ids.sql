WITH uses AS (
    SELECT *, count(*) AS row_count, regexp_full_match(game_id, '[0-9]{13}') AS is_proper
    FROM (SELECT 'master_games' AS table_name, league_name, game_id FROM master_games
          UNION ALL SELECT 'game_stats', league_name, game_id FROM game_stats
          UNION ALL SELECT 'player_game_logs', league_name, game_id FROM player_game_logs)
    WHERE game_id IS NOT NULL GROUP BY ALL
),
known AS (SELECT league_name, game_id FROM uses WHERE table_name = 'master_games' AND is_proper),
orphans AS (
    SELECT *, regexp_replace(game_id, '[^0-9]', '', 'g') AS digits,
           -- The edit distance counts bytes, so each other character is made a single one.
           regexp_replace(game_id, '[^0-9]', 'x', 'g') AS narrow
    FROM uses ANTI JOIN known USING (league_name, game_id)
)
SELECT table_name, o.league_name, o.game_id, row_count, count(k.game_id) AS candidates,
       CASE WHEN is_proper THEN 'unlisted' WHEN candidates = 0 THEN 'no_match'
            WHEN candidates = 1 THEN 'linked' ELSE 'ambiguous' END AS verdict,
       if(candidates = 1, min(k.game_id), NULL) AS master_game_id
FROM orphans o
LEFT JOIN known k ON k.league_name = o.league_name AND NOT is_proper
    AND (levenshtein(k.game_id, narrow) = 1 OR length(digits) >= 8 AND ends_with(k.game_id, digits))
GROUP BY table_name, o.league_name, o.game_id, row_count, is_proper
