SELECT batch_id,
    CASE WHEN make_timestamp(epoch_us(min(landed_at))) <= TIMESTAMP '2024-01-15 09:00:00' THEN 1 ELSE 2 END AS run_no
FROM landing_lines
GROUP BY batch_id
