-- DuckDB's parser also takes trailing commas, NaN and Infinity, so these are looked for outside strings.
request_bodies AS (
    SELECT *, CASE WHEN json_valid(payload) AND NOT regexp_matches(
        regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
    ) THEN payload END AS body
    FROM (SELECT DISTINCT * FROM score_requests WHERE endpoint IN ('/predict', '/predict_batch'))
),
request_lists AS (
    SELECT *, CASE
        WHEN body IS NOT NULL AND endpoint = '/predict' THEN [body]
        WHEN json_type(body) = 'ARRAY' THEN list_transform(json_extract(body, '$[*]'), lambda e: e::VARCHAR)
    END AS items
    FROM request_bodies
),
request_items AS (
    SELECT request_id, unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS record_no FROM request_lists
),
given_fields AS (
    SELECT request_id, record_no, field_name, coalesce(json_type(value), 'NULL') AS kind, value ->> '$' AS content
    FROM (
        SELECT request_id, record_no, unnest(json_keys(item)) AS field_name,
            unnest(json_extract(item, '$.*')) AS value, generate_subscripts(json_keys(item), 1) AS place
        FROM request_items WHERE json_type(item) = 'OBJECT'
    )
    QUALIFY row_number() OVER (PARTITION BY request_id, record_no, field_name ORDER BY place DESC) = 1
),
measure_fields AS (
    SELECT request_id, record_no, is_object, field_name, field_no, kind, CASE
        WHEN kind = 'BOOLEAN' THEN (content = 'true')::DOUBLE
        WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(content AS DOUBLE)
        WHEN kind = 'VARCHAR' AND regexp_full_match(
            content, '(?i)( *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)? *|[+-]?(nan|inf|infinity))'
        ) THEN TRY_CAST(trim(content, ' ') AS DOUBLE)
    END AS value
    FROM (
        SELECT request_id, record_no, coalesce(json_type(item) = 'OBJECT', false) AS is_object,
            unnest(['sepal_length', 'sepal_width', 'petal_length', 'petal_width']) AS field_name,
            unnest([1, 2, 3, 4]) AS field_no
        FROM request_items
    )
    LEFT JOIN given_fields USING (request_id, record_no, field_name)
),
records AS (
    SELECT request_id, record_no, list(value ORDER BY field_no) AS point,
        count(value) = 4 AS is_valid, bool_and(isfinite(value)) AS is_finite
    FROM measure_fields GROUP BY request_id, record_no
),
requests AS (
    SELECT request_id, caller_id, endpoint, received_at, body, items,
        CASE WHEN items IS NULL OR NOT is_valid THEN 'rejected' WHEN NOT is_finite THEN 'failed' ELSE 'ok' END AS outcome,
        len(items)::INT AS num_records,
        repeat('0', greatest(32 - length(coalesce(trace_id, '')), 0)) || lower(coalesce(trace_id, '')) AS trace_id,
        coalesce(answered_at, received_at) AS event_time,
        round_even((epoch_us(answered_at) - epoch_us(received_at)) / 10, 0) / 100 AS latency_ms
    FROM request_lists
    LEFT JOIN (
        SELECT request_id, bool_and(is_valid) AS is_valid, bool_and(is_finite) AS is_finite FROM records GROUP BY 1
    ) USING (request_id)
),
ok_records AS (
    SELECT request_id, record_no, point, endpoint, received_at
    FROM records JOIN requests USING (request_id) WHERE outcome = 'ok'
),
points AS (SELECT point FROM ok_records)
