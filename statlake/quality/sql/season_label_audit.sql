WITH dated AS (
    SELECT DISTINCT league_name, game_id, game_date, season, season_format,
           year(game_date - to_months(CASE season_format WHEN 'two_year' THEN 9
                                                         WHEN 'single_year' THEN 4 END)) AS y
    FROM master_games LEFT JOIN leagues USING (league_name)
)
SELECT league_name, game_id, game_date, season,
       y || if(season_format = 'two_year', '-' || right((y + 1)::VARCHAR, 2), '') AS derived_season,
       CASE WHEN derived_season IS NULL THEN 'unknown'
            WHEN regexp_full_match(season, '\d{4}(-\d\d)?') IS NOT TRUE THEN 'no_label'
            WHEN season = derived_season THEN 'ok' ELSE 'differs' END AS verdict
FROM dated
