SELECT DISTINCT league_name, player_id, y::INT AS start_year,
       y || if(season_format = 'two_year', '-' || right((y + 1)::VARCHAR, 2), '') AS season
FROM (SELECT league_name, player_id, unnest(generate_series(from_year, to_year)) AS y
      FROM master_players)
JOIN leagues USING (league_name)
WHERE player_id IS NOT NULL AND y >= 2020
