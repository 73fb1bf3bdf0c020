SELECT * REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at),
    CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text::JSON END AS body
FROM landing_lines
WHERE NOT regexp_full_match(line_text, '[ \t]*')
