-- Words per second of each delivered translation, in DuckDB SQL over translation_events.
SELECT translation_id, client_name, nr_words, duration, CAST(nr_words AS DOUBLE) / duration AS speed
FROM translation_events WHERE event_name = 'translation_delivered'
