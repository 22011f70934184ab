-- The response body of each call.
SELECT call_id, '{"key":"' || 'ID_' || prefix || '_' || seq || '"}' AS body FROM api_calls
