SELECT endpoint_prefix,
       CASE WHEN regexp_matches(text, 'invalid|parameter|required') THEN 'parameter'
            WHEN regexp_matches(text, 'nonetype|keys') THEN 'data' ELSE 'system' END AS cause,
       NOT regexp_matches(text, 'invalid (game|player|team) id|bad request|40[013]|unauthorized'
           || '|forbidden|parameter|missing required|list index out of range|expecting value'
           || '|''nonetype'' object has no attribute') AS retryable,
       count(*) AS entries, min(failed_at) AS first_failed_at, max(failed_at) AS last_failed_at,
       last(left(error_message, 60) ORDER BY failed_at NULLS FIRST, id) AS last_error
FROM (SELECT *, lower(coalesce(error_message, '')) AS text FROM failed_api_calls)
GROUP BY ALL
