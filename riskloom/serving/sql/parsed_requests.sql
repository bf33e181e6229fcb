SELECT request_id, sent_at, endpoint, if(json_type(parsed) = 'OBJECT', parsed, NULL) AS body
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS parsed FROM api_requests)
