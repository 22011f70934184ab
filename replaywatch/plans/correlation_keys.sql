-- Each call's correlation key.
SELECT call_id, 'ID_' || prefix || '_' || seq AS key FROM api_calls
