-- Delivered events, unchanged, in DuckDB SQL over translation_events.
SELECT * FROM translation_events WHERE event_name = 'translation_delivered'
