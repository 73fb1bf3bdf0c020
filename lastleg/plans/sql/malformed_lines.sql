-- uses: landed_objects
SELECT batch_id, line_no, CASE WHEN body IS NULL THEN 'NOT_AN_OBJECT' ELSE 'BAD_WEIGHT' END AS problem, line_text
FROM landed_objects
WHERE body IS NULL OR json_type(body, '$.weight_kg') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
