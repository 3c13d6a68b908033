SELECT source_file, line_number, event_id, event_timestamp
FROM product_events
WHERE event_timestamp IS NOT NULL AND event_timestamp > '2026-02-01T00:00:00Z'
