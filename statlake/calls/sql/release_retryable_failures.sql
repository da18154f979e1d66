SELECT id, endpoint_prefix, id_column, id_value,
       coalesce(failed_at < TIMESTAMP '2026-02-22', true)
       AND NOT regexp_matches(
           lower(coalesce(error_message, '')),
           'invalid (game|player|team) id|bad request|40[013]|unauthorized|forbidden|parameter'
           || '|missing required|list index out of range|expecting value'
           || '|''nonetype'' object has no attribute') AS released
FROM failed_api_calls
