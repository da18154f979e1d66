SELECT league_name AS league, player_id::VARCHAR AS playerid, trim(player_name, ' ') AS playername,
       birth_date AS birthdate, college, country, height, weight, court_position,
       try_cast(regexp_extract(draft_year, '^\d{4}$') AS INT) AS draftyear,
       split_part(playername, ' ', 1) AS firstname,
       nullif(regexp_extract(playername, '(?s) +(.*)', 1), '') AS lastname,
       coalesce(to_year >= 2025, true) AS isactive
FROM master_players WHERE player_id IS NOT NULL AND length(playername) BETWEEN 1 AND 200
QUALIFY row_number() OVER (
    PARTITION BY league_name, player_id
    ORDER BY season DESC NULLS LAST, last_updated DESC NULLS LAST, playername DESC,
             birth_date DESC NULLS LAST, college DESC NULLS LAST, country DESC NULLS LAST,
             height DESC NULLS LAST, weight DESC NULLS LAST, court_position DESC NULLS LAST,
             draftyear DESC NULLS LAST, to_year DESC NULLS LAST) = 1
