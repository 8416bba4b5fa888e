SELECT request_id,
       lower(regexp_replace(coalesce(search_query, ''), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'))
           AS query_text
FROM browse_requests
