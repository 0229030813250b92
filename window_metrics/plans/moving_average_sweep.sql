-- Moving average delivery time for every valid window shape of window_settings, in DuckDB SQL.
WITH shapes AS (
  SELECT setting_id, window_size AS size, window_period AS period
  FROM window_settings WHERE window_size > 0 AND window_period > 0
), timed AS (
  SELECT duration,
         CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}\.\d{1,6}')
              THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S.%f') END AS event_time
  FROM translation_events
), seconds AS (
  SELECT *, CAST(floor(epoch_us(event_time) / 1000000.0) AS BIGINT) AS sec FROM timed
), candidates AS (
  SELECT seconds.*, shapes.*,
         unnest(range(0, CAST(ceil(shapes.size / shapes.period) AS BIGINT))) AS j
  FROM seconds, shapes
), windowed AS (
  SELECT *, sec - (((sec % period) + period) % period) - j * period + size AS window_end
  FROM candidates
)
SELECT setting_id,
       strftime(make_timestamp(window_end * 1000000), '%Y-%m-%d %H:%M:%S') AS date,
       CAST(sum(duration) AS DOUBLE) / count(*) AS average_delivery_time
FROM windowed
WHERE window_end > sec
GROUP BY setting_id, window_end
