WITH
-- include: seasons
SELECT league_name, season, season_type, league_id, start_year AS season_start_year,
       (SELECT count(DISTINCT game_id) FROM master_games m
        WHERE m.league_name = s.league_name AND m.season = s.season
          AND if(m.season_type = 'Preseason', 'Pre Season', m.season_type) = t.season_type
       ) AS stored_games
FROM seasons s, season_types t
WHERE start_year BETWEEN founded AND 2025 AND season_type <> 'Preseason'
  AND (season_type <> 'IST' OR start_year >= 2023)
