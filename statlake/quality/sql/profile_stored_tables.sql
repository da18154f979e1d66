WITH cells AS (
    SELECT endpoint_name, dataset,
           unnest(['game_id', 'team_id', 'player_id', 'action_number', 'time_played', 'points',
                   'rebounds', 'assists', 'turnovers', 'rating', 'remark',
                   'data_collected_date']) AS column_name,
           unnest([game_id, team_id::VARCHAR, player_id::VARCHAR, action_number::VARCHAR,
                   time_played, points::VARCHAR, rebounds::VARCHAR, assists::VARCHAR,
                   turnovers::VARCHAR, if(rating = 0, 0, rating)::VARCHAR, remark,
                   data_collected_date::VARCHAR]) AS cell
    FROM game_stats
),
typed AS (
    SELECT *, column_name IN ('game_id', 'time_played', 'remark') AS is_text,
           if(is_text, NULL, try_cast(cell AS DOUBLE)) AS figure
    FROM cells
)
SELECT endpoint_name, dataset, column_name, count(*) AS row_count,
       count(*) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
       if(is_text, count(*) FILTER (regexp_full_match(cell, ' *')), NULL) AS blank_count,
       if(is_text, max(length(cell)), NULL)::INT AS max_length,
       min(figure) AS min_value, max(figure) AS max_value
FROM typed GROUP BY endpoint_name, dataset, column_name, is_text
