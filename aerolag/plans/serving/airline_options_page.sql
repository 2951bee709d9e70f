-- uses: remaining = still_leaving(schedule_requests)
WITH menus AS (
    SELECT request_id, list(airline_name ORDER BY soonest, airline_name) AS choices
    FROM (SELECT request_id, airline_name, min(sched_dep) AS soonest FROM remaining GROUP BY ALL)
    GROUP BY request_id
), pages AS (
    SELECT request_id, coalesce(page_no, 0)::BIGINT AS page, coalesce(choices, []) AS offered,
        if(page < 0, [], offered[2 * page + 1:2 * page + 2]) AS shown
    FROM schedule_requests LEFT JOIN menus USING (request_id)
)
SELECT request_id, len(offered) AS option_count,
    ['sel_airline_' || choice FOR choice IN shown] AS button_ids,
    [if(length(choice) >= 20, left(choice, 16) || '...', choice) FOR choice IN shown] AS titles,
    if(shown <> [] AND len(offered) > 2 * page + 2, 'next_airline_' || (page + 1), NULL) AS next_button_id
FROM pages
