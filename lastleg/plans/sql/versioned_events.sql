-- uses: ranked_events
SELECT *, dense_rank() OVER (ORDER BY date_trunc('week', _ingested_at)) AS version FROM ranked_events
