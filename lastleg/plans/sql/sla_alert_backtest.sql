-- uses: ranked_events, shipment_deadlines
WITH leads AS (SELECT unnest([1, 2, 4, 8]) AS lead_hours),
cases AS (
    SELECT lead_hours, NOT coalesce(delivered_at <= deadline, false) AS breached,
        coalesce(arg_min(status, recency) FILTER (_ingested_at <= deadline - to_hours(lead_hours))
            NOT IN ('DELIVERED', 'FAILED_DELIVERY'), false) AS warned
    FROM (SELECT *, unnest([1, 2, 4, 8]) AS lead_hours FROM shipment_deadlines) JOIN ranked_events USING (shipment_id)
    WHERE deadline <= TIMESTAMP '2024-01-30 12:00:00'
    GROUP BY lead_hours, shipment_id, deadline, delivered_at)
SELECT lead_hours,
    count(*) FILTER (warned AND breached) AS caught_count,
    count(*) FILTER (warned AND NOT breached) AS false_alarm_count,
    count(*) FILTER (NOT warned AND breached) AS missed_count,
    count(*) FILTER (NOT warned AND NOT breached) AS quiet_count
FROM leads LEFT JOIN cases USING (lead_hours)
GROUP BY ALL
