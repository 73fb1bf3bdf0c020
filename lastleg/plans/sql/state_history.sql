-- uses: versioned_events
WITH offers AS (
    SELECT version, count(*) AS event_rows, max(_ingested_at) AS last_load, max(event_timestamp_parsed) AS offered,
        max(max(event_timestamp_parsed)) OVER (
            PARTITION BY shipment_id ORDER BY version ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
    FROM versioned_events
    GROUP BY version, shipment_id)
SELECT version, max(last_load) AS committed_at, sum(event_rows)::BIGINT AS event_count,
    count(*) FILTER (held IS NULL) AS inserted_count,
    count(*) FILTER (offered > held) AS updated_count,
    count(*) FILTER (offered <= held) AS ignored_count,
    (sum(inserted_count) OVER (ORDER BY version))::BIGINT AS row_count
FROM offers
GROUP BY version
