-- Event ids, kinds, tracker ids and times of every line.
WITH l AS (
  SELECT path, time, '&' || regexp_extract(path, '^[^?]*\?(.*)$', 1) AS q FROM pixel_log)
SELECT path, try_strptime(time, '%Y-%m-%dT%H:%M:%S%z') AS receive_time, url_decode(replace(nullif(regexp_extract(q, '&eid=([^&]+)', 1), ''), '+', ' ')) AS eid, url_decode(replace(nullif(regexp_extract(q, '&e=([^&]+)', 1), ''), '+', ' ')) AS e, url_decode(replace(nullif(regexp_extract(q, '&uid=([^&]+)', 1), ''), '+', ' ')) AS uid, url_decode(replace(nullif(regexp_extract(q, '&vid=([^&]+)', 1), ''), '+', ' ')) AS vid, url_decode(replace(nullif(regexp_extract(q, '&duid=([^&]+)', 1), ''), '+', ' ')) AS duid,
  CASE WHEN regexp_full_match(url_decode(replace(nullif(regexp_extract(q, '&dtm=([^&]+)', 1), ''), '+', ' ')), '[+-]?[0-9]{1,18}') AND TRY_CAST(url_decode(replace(nullif(regexp_extract(q, '&dtm=([^&]+)', 1), ''), '+', ' ')) AS BIGINT)
       BETWEEN -62135596800000 AND 253402300799999 THEN make_timestamptz(CAST(url_decode(replace(nullif(regexp_extract(q, '&dtm=([^&]+)', 1), ''), '+', ' ')) AS BIGINT) * 1000) END AS device_time,
  CASE WHEN regexp_full_match(url_decode(replace(nullif(regexp_extract(q, '&stm=([^&]+)', 1), ''), '+', ' ')), '[+-]?[0-9]{1,18}') AND TRY_CAST(url_decode(replace(nullif(regexp_extract(q, '&stm=([^&]+)', 1), ''), '+', ' ')) AS BIGINT)
       BETWEEN -62135596800000 AND 253402300799999 THEN make_timestamptz(CAST(url_decode(replace(nullif(regexp_extract(q, '&stm=([^&]+)', 1), ''), '+', ' ')) AS BIGINT) * 1000) END AS sent_time
FROM l
