WITH {{requests}},
{{current_answers}}
SELECT request_id, record_no, received_at, prediction AS species, confidence FROM ok_records JOIN answers USING (point)
