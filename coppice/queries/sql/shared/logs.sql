event_bodies AS (
    SELECT pod, min(line_id) AS first_line_id, count(DISTINCT line_id)::INT AS num_lines,
        CASE WHEN json_valid(printed) AND NOT regexp_matches(
            regexp_replace(printed, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
        ) THEN printed END AS body
    FROM (
        SELECT pod, line_id, regexp_extract(log_line, '(?s)^(?:INFO|ERROR):     (.*)$', 1) || regexp_extract(
            log_line, '(?s)^\{"severity": "(?:INFO|ERROR)", "message": "(.*)", "timestamp": "[^"]*"\}$', 1
        ) AS printed
        FROM service_logs
    )
    GROUP BY pod, printed
),
event_fields AS (
    SELECT pod, first_line_id, num_lines,
        list_transform(
            ['$.event', '$.trace_id', '$.result.species', '$.status', '$.error', '$.path'],
            lambda p: CASE WHEN json_type(body, p) = 'VARCHAR' THEN json_extract_string(body, p) END
        ) AS strings,
        list_transform(
            ['$.input.sepal_length', '$.input.sepal_width', '$.input.petal_length', '$.input.petal_width',
             '$.timestamp', '$.result.confidence', '$.batch_size', '$.latency_ms'],
            lambda p: CASE WHEN json_type(body, p) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(body, p) AS DOUBLE) END
        ) AS numbers,
        TRY_CAST(body ->> '$.timestamp' AS DECIMAL(24, 6)) AS seconds
    FROM event_bodies
),
logged_events AS (
    SELECT first_line_id, num_lines, pod, strings[1] AS event_name,
        make_timestamp((seconds * 1000000)::BIGINT) AS event_time, strings[2] AS trace_id,
        numbers[1] AS sepal_length, numbers[2] AS sepal_width, numbers[3] AS petal_length, numbers[4] AS petal_width,
        strings[3] AS species, numbers[6] AS confidence,
        CASE WHEN numbers[7] = trunc(numbers[7]) THEN TRY_CAST(numbers[7] AS BIGINT) END AS batch_size,
        numbers[8] AS latency_ms, strings[4] AS status, strings[5] AS error_text, strings[6] AS request_path
    FROM event_fields
    WHERE strings[1] IS NOT NULL AND numbers[5] BETWEEN 0 AND 1e10
),
predictions AS (SELECT * FROM logged_events WHERE event_name = 'prediction'),
finite_predictions AS (
    SELECT *, [sepal_length, sepal_width, petal_length, petal_width] AS point
    FROM predictions
    WHERE isfinite(sepal_length) AND isfinite(sepal_width) AND isfinite(petal_length) AND isfinite(petal_width)
),
access_lines AS (
    SELECT line_id, pod, logged_at, parts.method, parts.path, parts.code
    FROM (
        SELECT DISTINCT line_id, pod, logged_at, regexp_extract(
            log_line, '^INFO:     \S+:[0-9]+ - "(\S+) (\S+) HTTP/1\.1" ([0-9]{3})', ['method', 'path', 'code']
        ) AS parts
        FROM service_logs
    )
    WHERE parts.code <> ''
)
