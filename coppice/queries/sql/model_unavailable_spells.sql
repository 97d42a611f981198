WITH {{logs}},
probes AS (
    SELECT pod, line_id, logged_at, code, lead(logged_at) OVER pod_order AS next_time,
        count(*) FILTER (code = '200') OVER pod_order AS spell_no
    FROM access_lines
    WHERE method = 'GET' AND path = '/health' AND code IN ('200', '503')
    WINDOW pod_order AS (PARTITION BY pod ORDER BY logged_at, line_id)
)
SELECT pod, first(line_id ORDER BY logged_at, line_id) AS first_line_id, min(logged_at) AS started_at,
    max(logged_at) AS last_failed_at, count(*) AS failed_probes, last(next_time ORDER BY logged_at, line_id) AS recovered_at
FROM probes WHERE code = '503' GROUP BY pod, spell_no
