-- Lines received more than an hour after the device time.
WITH b AS (
  SELECT path, url_decode(replace(nullif(regexp_extract(path, '^[^?]*\?(?:[^&]*&)*?eid=([^&]+)', 1), ''), '+', ' ')) AS eid, try_strptime(time, '%Y-%m-%dT%H:%M:%S%z') AS receive_time,
    CASE WHEN regexp_full_match(url_decode(replace(nullif(regexp_extract(path, '^[^?]*\?(?:[^&]*&)*?dtm=([^&]+)', 1), ''), '+', ' ')), '[+-]?[0-9]{1,18}') AND TRY_CAST(url_decode(replace(nullif(regexp_extract(path, '^[^?]*\?(?:[^&]*&)*?dtm=([^&]+)', 1), ''), '+', ' ')) AS BIGINT) BETWEEN -62135596800000 AND 253402300799999 THEN make_timestamptz(CAST(url_decode(replace(nullif(regexp_extract(path, '^[^?]*\?(?:[^&]*&)*?dtm=([^&]+)', 1), ''), '+', ' ')) AS BIGINT) * 1000) END AS device_time
  FROM pixel_log)
SELECT path, eid, receive_time, device_time,
  CAST(floor((epoch_us(receive_time) - epoch_us(device_time)) / 1000000) AS BIGINT) AS lag_seconds
FROM b WHERE epoch_us(receive_time) - epoch_us(device_time) > 3600000000
