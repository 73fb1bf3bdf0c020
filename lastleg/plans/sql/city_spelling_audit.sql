WITH spellings AS (
    SELECT spelling, count(*) AS mention_count
    FROM (SELECT unnest([origin_city, destination_city]) AS spelling FROM shipment_events)
    GROUP BY ALL)
SELECT *, first(spelling) OVER city AS usual_spelling, first(mention_count) OVER city AS usual_mention_count
FROM spellings
WINDOW city AS (
    PARTITION BY nfc_normalize(lower(trim(spelling, ' ' || chr(9) || chr(160)))) ORDER BY mention_count DESC, spelling)
QUALIFY spelling <> usual_spelling
