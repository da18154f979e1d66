-- Every league's requested seasons, and the season types.
seasons AS (
    SELECT league_name, league_id, leagues.start_year AS founded, y::INT AS start_year,
           y || if(season_format = 'two_year', '-' || right((y + 1)::VARCHAR, 2), '') AS season
    FROM leagues, range(1996, 2027) AS years(y)
),
season_types AS (
    SELECT unnest(['Regular Season', 'Playoffs', 'Pre Season', 'Preseason', 'All Star', 'IST'])
        AS season_type
)
