WITH
-- include: latest_collections
,
years AS (
    SELECT league_name, game_id, max(season[:4]::INT) AS year
    FROM master_games WHERE regexp_full_match(season, '\d{4}(-\d\d)?') GROUP BY ALL
),
samples AS (
    FROM (SELECT league_name, endpoint_name, dataset, year,
                 unnest(['points', 'rebounds', 'assists', 'turnovers', 'rating']) AS column_name,
                 unnest([points, rebounds, assists, turnovers, rating]) AS x
          FROM latest_rows JOIN years USING (league_name, game_id))
    WHERE isfinite(x)
),
tests AS (
    SELECT league_name, endpoint_name, dataset, column_name, year AS start_year,
           lag(year) OVER in_time AS previous_year, count(*) AS value_count,
           lag(count(*)) OVER in_time AS previous_count
    FROM samples GROUP BY league_name, endpoint_name, dataset, column_name, year
    WINDOW in_time AS (PARTITION BY league_name, endpoint_name, dataset, column_name ORDER BY year)
    QUALIFY previous_year IS NOT NULL
),
gaps AS (
    SELECT tests.*, abs(count(*) FILTER (year = start_year) OVER up_to / value_count
                        - count(*) FILTER (year = previous_year) OVER up_to / previous_count) AS gap
    FROM tests JOIN samples USING (league_name, endpoint_name, dataset, column_name)
    WHERE year IN (start_year, previous_year)
    WINDOW up_to AS (
        PARTITION BY league_name, endpoint_name, dataset, column_name, start_year ORDER BY x)
)
SELECT *, distance > 1.95 * sqrt(1 / value_count + 1 / previous_count) AS shifted
FROM (SELECT * EXCLUDE (gap), max(gap) AS distance FROM gaps GROUP BY ALL)
