-- uses: remaining = still_leaving(schedule_requests); request_answers = answered(schedule_requests, remaining)
SELECT * FROM request_answers
