WITH {{requests}}
SELECT caller_id, endpoint, count(*) AS requests, count(*) FILTER (outcome = 'ok') AS ok_requests,
    count(*) FILTER (outcome = 'rejected') AS rejected_requests, count(*) FILTER (outcome = 'failed') AS failed_requests,
    sum(if(outcome = 'ok', num_records, 0))::BIGINT AS ok_records, rejected_requests / count(*) AS reject_share
FROM requests GROUP BY caller_id, endpoint
