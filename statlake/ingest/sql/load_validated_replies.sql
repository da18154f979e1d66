WITH
-- include: replies
,
checked AS (
    SELECT response_id, len(cells) <> len(headers) AS wrong_width,
           len(list_filter(['gameid', 'playerid', 'teamid'], lambda n:
               list_contains(names, n) AND cells[list_position(names, n)] IS NULL)) > 0 AS missing_id,
           (cells[list_position(names, 'gameid')] <> p_game
            OR cells[list_position(names, 'playerid')] <> p_player
            OR cells[list_position(names, 'teamid')] <> p_team
            OR cells[list_position(names, 'season')] <> p_season) IS TRUE AS wrong_request,
           len(list_filter(['points', 'rebounds', 'assists'], lambda n:
               NOT regexp_full_match(cells[list_position(names, n)], '[0-9]+'))) > 0 AS bad_count,
           row_pos > min(row_pos) OVER (PARTITION BY response_id, dataset_pos, cells) AS repeated_row,
           wrong_width OR missing_id OR wrong_request OR bad_count OR repeated_row AS is_bad
    FROM dataset_rows
)
SELECT league_name, endpoint_name, count(DISTINCT response_id) AS responses,
       count(*) FILTER (is_bad IS NULL) AS empty_responses, count(is_bad) AS row_count,
       count(*) FILTER (wrong_width) AS wrong_width, count(*) FILTER (missing_id) AS missing_id,
       count(*) FILTER (wrong_request) AS wrong_request, count(*) FILTER (bad_count) AS bad_count,
       count(*) FILTER (repeated_row) AS repeated_row, count(*) FILTER (is_bad) AS quarantined,
       count(*) FILTER (NOT is_bad) AS loaded, 1000 * loaded >= 995 * row_count AS meets_target
FROM replies LEFT JOIN checked USING (response_id)
WHERE readable GROUP BY league_name, endpoint_name
