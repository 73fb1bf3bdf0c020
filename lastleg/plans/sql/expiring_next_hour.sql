-- uses: sla_monitor
SELECT * FROM sla_monitor WHERE hours_until_sla BETWEEN 0 AND 1
