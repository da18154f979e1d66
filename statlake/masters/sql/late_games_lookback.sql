WITH
-- include: replies
,
-- include: listings
SELECT league_name, game_id, game_date, (mark - game_date)::INT AS days_behind,
       game_date > mark - 3 AS recovered
FROM (SELECT league_name, game_id, max(game_date) AS game_date FROM listed_games GROUP BY ALL)
JOIN (SELECT league_name, max(game_date) AS mark FROM master_games GROUP BY ALL) USING (league_name)
ANTI JOIN master_games USING (league_name, game_id)
WHERE game_id IS NOT NULL AND game_date <= mark
