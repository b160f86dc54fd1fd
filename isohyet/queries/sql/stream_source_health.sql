SELECT dataset_id, date_trunc('hour', finished_at) AS hour_start, count(*) FILTER (http_status = 200) AS n_answered,
       count(*) FILTER (http_status = 404) AS n_not_found, count(*) FILTER (failed) AS n_failed,
       count(*) FILTER (http_status = 429) AS n_throttled,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM fetches GROUP BY ALL
