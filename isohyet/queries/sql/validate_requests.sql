SELECT request_id, verdict, if(verdict = 'ok', range_start, NULL) AS range_start,
       if(verdict = 'ok', range_end, NULL) AS range_end,
       if(verdict = 'ok', list_sort(list_distinct(asked)), NULL) AS resolved_vars
FROM requests
