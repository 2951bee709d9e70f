-- uses: remaining = still_leaving(schedule_requests)
WITH menus AS (
    SELECT request_id, list_sort(list(DISTINCT dep_time)) AS choices
    FROM remaining WHERE airline_name = asked_airline GROUP BY request_id
), pages AS (
    SELECT request_id, coalesce(page_no, 0)::BIGINT AS page, coalesce(choices, []) AS offered,
        if(page < 0, [], offered[2 * page + 1:2 * page + 2]) AS shown
    FROM schedule_requests LEFT JOIN menus USING (request_id)
)
SELECT request_id, len(offered) AS option_count,
    ['sel_time_' || choice FOR choice IN shown] AS button_ids,
    shown AS titles,
    if(shown <> [] AND len(offered) > 2 * page + 2, 'next_time_' || (page + 1), NULL) AS next_button_id
FROM pages
