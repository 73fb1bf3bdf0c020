-- uses: latest_per_shipment, stored_rows
WITH actions AS (
    SELECT coalesce(s.shipment_id, t.shipment_id) AS shipment_id,
        CASE WHEN t.shipment_id IS NULL THEN 'inserted'
            WHEN s.shipment_id IS NULL THEN 'untouched'
            WHEN s.event_timestamp_parsed > t.event_timestamp_parsed THEN 'updated'
            ELSE 'ignored' END AS merge_action
    FROM latest_per_shipment s FULL JOIN stored_rows t ON s.shipment_id = t.shipment_id)
SELECT * FROM latest_per_shipment JOIN actions USING (shipment_id) WHERE merge_action IN ('inserted', 'updated')
UNION ALL BY NAME
SELECT * FROM stored_rows JOIN actions USING (shipment_id) WHERE merge_action IN ('untouched', 'ignored')
