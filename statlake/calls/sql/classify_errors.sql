WITH errors AS (
    SELECT DISTINCT response_id, endpoint_name, lower(error_message) AS text,
           regexp_matches(text, 'invalid (game|player|team) id|bad request|40[013]|unauthorized'
               || '|forbidden|parameter|missing required|list index out of range|expecting value'
           ) AS shared
    FROM api_responses WHERE error_message IS NOT NULL
)
SELECT response_id, endpoint_name,
       shared OR contains(text, '''nonetype'' object has no attribute') AS permanent,
       shared OR regexp_matches(text, 'nonetype|keys|missing 1 required positional argument')
           AS permanent_broad,
       CASE WHEN regexp_matches(text, 'invalid|parameter|required') THEN 'parameter'
            WHEN regexp_matches(text, 'nonetype|keys') THEN 'data' ELSE 'system' END AS cause
FROM errors
