WITH
-- include: replies
,
required AS (
    SELECT endpoint_name,
           list_transform(required_params, lambda k: regexp_replace(k, '_nullable$', '')) AS stems,
           list_filter(stems, lambda k, i: k IS NOT NULL AND list_position(stems, k) = i) AS wanted
    FROM endpoints
)
SELECT response_id, dataset_pos, endpoint_name,
       list_reverse(list_filter(coalesce(wanted, []), lambda k: NOT regexp_matches(
           ' ' || coalesce(array_to_string(names, ' '), '') || ' ',
           ' ' || lower(regexp_replace(k, '[^A-Za-z0-9]', '', 'g'))
               || if(k = 'season', '(id)?', '') || '(nullable)? '))) AS added_keys,
       list_transform(added_keys, lambda k: p ->> if(json_exists(p, k), k, k || '_nullable'))
           AS added_values,
       if('data_collected_date' IN list_transform(headers, lambda h: lower(h)), NULL, fetched_at)
           AS added_time
FROM datasets JOIN required USING (endpoint_name) WHERE row_count > 0
