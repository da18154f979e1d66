WITH sides AS (
    SELECT league_name, left(season, 4)::INT AS start_year, game_id,
           unnest([home_team_id, away_team_id]) AS team_id
    FROM master_games WHERE regexp_full_match(season, '\d{4}(-\d\d)?') AND game_id IS NOT NULL
),
years AS (
    SELECT league_name, unnest(generate_series(min(start_year), max(start_year)))::INT AS start_year
    FROM sides GROUP BY league_name
),
counted AS (
    SELECT league_name, start_year, count(DISTINCT game_id) AS games,
           count(DISTINCT team_id) AS teams,
           (SELECT count(DISTINCT player_id) FROM master_players p
            WHERE p.league_name = y.league_name
              AND try_cast(regexp_extract(season, '^(\d{4})(-\d\d)?$', 1) AS INT) = y.start_year
           ) AS players
    FROM years y LEFT JOIN sides USING (league_name, start_year) GROUP BY league_name, start_year
)
SELECT *, lag(games) OVER (PARTITION BY league_name ORDER BY start_year) AS previous_games,
       CASE WHEN games = 0 THEN 'absent' WHEN previous_games IS NULL THEN 'first'
            WHEN games < previous_games / 2 THEN 'drop' WHEN games > previous_games * 2 THEN 'jump'
            ELSE 'ok' END AS flag
FROM counted
