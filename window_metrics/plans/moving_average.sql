-- Mean duration of all events per window, in DuckDB SQL over the translation_events table.
-- Placeholders: ${size} and ${period} in seconds, ${fanout} = ceil(size / period).
WITH timed AS (
  SELECT duration,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}')
              THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S.%f') END AS event_time
  FROM translation_events
), seconds AS (
  SELECT *, CAST(floor(epoch_us(event_time) / 1000000.0) AS BIGINT) AS sec FROM timed
), windowed AS (
  SELECT seconds.*, sec - (((sec % ${period}) + ${period}) % ${period}) - j * ${period} + ${size} AS window_end
  FROM seconds, range(0, ${fanout}) AS r(j)
  WHERE sec - (((sec % ${period}) + ${period}) % ${period}) - j * ${period} + ${size} > sec
)
SELECT strftime(make_timestamp(window_end * 1000000), '%Y-%m-%d %H:%M:%S') AS date,
       CAST(sum(duration) AS DOUBLE) / count(*) AS average_delivery_time
FROM windowed
GROUP BY window_end
