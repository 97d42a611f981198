WITH {{requests}}
SELECT date_trunc('hour', received_at) AS hour_start, endpoint, count(*) FILTER (outcome = 'ok') AS ok_requests,
    count(*) FILTER (outcome = 'rejected') AS rejected_requests, count(*) FILTER (outcome = 'failed') AS failed_requests,
    sum(if(outcome = 'ok', num_records, 0))::BIGINT AS ok_records
FROM requests GROUP BY 1, 2
