-- The typed rows of the three listings, each with its place from the last. Needs the replies.
listed_games AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at DESC, response_id DESC, row_pos DESC) AS age,
           cells[list_position(names, 'gameid')] AS game_id,
           try_cast(regexp_extract(cells[list_position(names, 'gamedate')], '^\d{4}-\d\d-\d\d')
                    AS DATE) AS game_date,
           list_transform(['hometeamid', 'awayteamid', 'homepoints', 'awaypoints'], lambda n:
               try_cast(regexp_extract(cells[list_position(names, n)], '^-?\d+$') AS BIGINT)
           ) AS figures
    FROM dataset_rows WHERE endpoint_name = 'GameListing' AND dataset_pos = 0
),
listed_players AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at DESC, response_id DESC, row_pos DESC) AS age,
           list_transform(cells, lambda c: regexp_extract(c, '^-?\d+$')) AS digits,
           try_cast(digits[coalesce(list_position(names, 'personid'),
                                    list_position(names, 'playerid'),
                                    list_position(names, 'id'))] AS BIGINT) AS player_id,
           cells[list_position(names, 'playername')] AS player_name,
           try_cast(digits[list_position(names, 'teamid')] AS BIGINT) AS team_id,
           cells[list_position(names, 'weight')] AS weight,
           try_cast(digits[list_position(names, 'fromyear')] AS INT) AS from_year,
           try_cast(digits[list_position(names, 'toyear')] AS INT) AS to_year
    FROM dataset_rows WHERE endpoint_name = 'PlayerListing' AND dataset_pos = 0
),
listed_teams AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at DESC, response_id DESC, row_pos DESC) AS age,
           list_transform(cells, lambda c: regexp_extract(c, '^-?\d+$')) AS digits,
           try_cast(digits[coalesce(list_position(names, 'teamid'), list_position(names, 'id'))]
                    AS BIGINT) AS team_id,
           cells[list_position(names, 'fullname')] AS full_name,
           cells[list_position(names, 'abbreviation')] AS abbreviation,
           cells[list_position(names, 'city')] AS city,
           try_cast(digits[list_position(names, 'yearfounded')] AS INT) AS year_founded
    FROM dataset_rows WHERE endpoint_name = 'TeamListing' AND dataset_pos = 0
)
