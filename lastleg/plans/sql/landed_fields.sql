-- uses: landed_objects
SELECT batch_id, landed_at, member.key AS field_name, member.value AS json_value,
    CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN member.type = 'VARCHAR' THEN 'string'
        ELSE lower(member.type) END AS value_kind
FROM landed_objects, json_each(body) member
QUALIFY member.id = max(member.id) OVER (PARTITION BY batch_id, line_no, member.key)
