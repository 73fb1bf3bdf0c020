-- uses: landed_fields
WITH hints(field_name, hint) AS (VALUES ('weight_kg', 'float'), ('event_id', 'string'), ('shipment_id', 'string')),
seen AS (
    SELECT field_name, list(DISTINCT value_kind) FILTER (value_kind <> 'null') AS kinds,
        bool_and(regexp_full_match(json_value, '-?\d+') AND try_cast(json_value::VARCHAR AS BIGINT) IS NOT NULL)
            FILTER (value_kind <> 'null') AS integers
    FROM landed_fields
    GROUP BY ALL)
SELECT field_name,
    coalesce(hint, CASE WHEN integers THEN 'bigint'
        WHEN kinds = ['number'] THEN 'double'
        WHEN kinds = ['boolean'] THEN 'boolean'
        WHEN kinds = ['object'] THEN 'struct'
        WHEN kinds = ['array'] THEN 'array'
        ELSE 'string' END) AS data_type,
    hint IS NOT NULL AS hinted
FROM seen FULL JOIN hints USING (field_name)
