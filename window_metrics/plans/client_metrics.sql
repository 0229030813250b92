-- Per-client delivery metrics per window, in DuckDB SQL over the translation_events table.
-- Placeholders: ${size} and ${period} in seconds, ${fanout} = ceil(size / period).
WITH kept AS (
  SELECT client_name, nr_words, duration,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}')
              THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S.%f') END AS event_time
  FROM translation_events
  WHERE event_name = 'translation_delivered'
), seconds AS (
  SELECT *, CAST(floor(epoch_us(event_time) / 1000000.0) AS BIGINT) AS sec FROM kept
), windowed AS (
  SELECT seconds.*, sec - (((sec % ${period}) + ${period}) % ${period}) - j * ${period} + ${size} AS window_end
  FROM seconds, range(0, ${fanout}) AS r(j)
  WHERE sec - (((sec % ${period}) + ${period}) % ${period}) - j * ${period} + ${size} > sec
)
SELECT client_name,
       count(*) AS nr_events,
       CAST(sum(nr_words) AS BIGINT) AS total_nr_words,
       CAST(printf('%.2f', min(CAST(nr_words AS DOUBLE) / duration)) AS DOUBLE) AS slowest_translation,
       CAST(printf('%.2f', CAST(sum(duration) AS DOUBLE) / count(*)) AS DOUBLE) AS average_delivery_time,
       strftime(make_timestamp(window_end * 1000000), '%Y-%m-%d %H:%M:%S') AS date
FROM windowed
GROUP BY client_name, window_end
