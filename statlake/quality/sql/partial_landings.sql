WITH held AS (FROM game_stats WHERE game_id IS NOT NULL)
SELECT league_name, endpoint_name, game_id, present_datasets,
       list_filter(expected, lambda d: d NOT IN present_datasets) AS absent_datasets,
       'a' IN present_datasets AS hidden
FROM (SELECT league_name, endpoint_name, game_id,
             list_sort(list(DISTINCT dataset)) AS present_datasets
      FROM held GROUP BY ALL)
JOIN (SELECT endpoint_name, list_sort(list(DISTINCT dataset)) AS expected FROM held GROUP BY ALL)
    USING (endpoint_name)
WHERE present_datasets <> expected
