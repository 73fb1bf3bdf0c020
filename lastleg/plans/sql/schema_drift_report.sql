-- uses: landed_fields
SELECT field_name, value_kind, count(*) AS line_count, count(DISTINCT batch_id) AS file_count,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM landed_fields
GROUP BY ALL
