WITH {{requests}}
SELECT request_id, -1 AS record_no, '' AS field_name, if(body IS NULL, 'no_json', 'not_array') AS reason
FROM requests WHERE items IS NULL
UNION ALL
SELECT DISTINCT request_id, record_no, '', 'not_object' FROM measure_fields WHERE NOT is_object
UNION ALL
SELECT request_id, record_no, field_name,
    CASE WHEN kind IS NULL THEN 'missing' WHEN kind = 'NULL' THEN 'null_value' ELSE 'not_number' END
FROM measure_fields WHERE is_object AND value IS NULL
