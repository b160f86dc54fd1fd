SELECT run_id, count(*) AS n_granules, sum(if(http_status = 200, n_got, 0))::BIGINT AS days_written,
       sum(if(http_status = 200, len(asked_days) - n_got, 0))::BIGINT AS days_undelivered,
       count(*) FILTER (http_status = 404) AS granules_not_found,
       sum(if(http_status = 404, len(asked_days), 0))::BIGINT AS days_not_found, count(*) FILTER (failed) AS n_errors,
       coalesce((list(message ORDER BY f.finished_at, fetch_id) FILTER (failed))[1:20], []) AS messages,
       bool_or(failed)::INT AS exit_code, max(f.finished_at) AS finished_at
FROM (
    SELECT *, len([day FOR day IN asked_days IF list_contains(got_days, day)]) AS n_got,
           var_name || ':' || asked_days[1] || ': ' || coalesce(error_text, '') AS message
    FROM fetches
) f
GROUP BY run_id
