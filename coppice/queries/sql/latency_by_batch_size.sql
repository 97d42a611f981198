WITH {{logs}},
sized AS (
    SELECT event_name, latency_ms, if(event_name = 'prediction', 1, batch_size) AS size,
        list_max(list_filter(list_transform(range(63), lambda k: (2 ** k)::BIGINT), lambda p: p <= size)) AS size_from
    FROM logged_events
    WHERE event_name IN ('prediction', 'batch_prediction') AND latency_ms IS NOT NULL AND size >= 1
),
grouped AS (
    SELECT event_name, size_from, count(*) AS calls, sum(size)::BIGINT AS num_records,
        list(latency_ms ORDER BY latency_ms) AS latencies
    FROM sized GROUP BY event_name, size_from
)
SELECT event_name, size_from, calls, num_records, latencies[(calls * 50 + 99) // 100] AS p50_ms,
    latencies[(calls * 95 + 99) // 100] AS p95_ms, latencies[(calls * 99 + 99) // 100] AS p99_ms,
    list_sum(latencies) / num_records AS ms_per_record
FROM grouped
