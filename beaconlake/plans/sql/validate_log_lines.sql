-- Log lines failing at least one check, with the sorted names of the failed checks.
WITH l AS (
  SELECT path, ip, time, starts_with(path, '/i?') AS beacon,
         '&' || regexp_extract(path, '^[^?]*\?(.*)$', 1) AS q
  FROM pixel_log),
f AS (
  SELECT l.*, nullif(regexp_extract(q, '&eid=([^&]+)', 1), '') AS eid,
         nullif(regexp_extract(q, '&cx=([^&]+)', 1), '') AS cx_raw
  FROM l),
d AS (
  SELECT f.*, translate(replace(replace(url_decode(url_decode(url_decode(cx_raw))), chr(13), ''), chr(10), ''), '-_', '+/') AS cx
  FROM f),
b AS (
  SELECT d.*, rtrim(cx, '=') AS body,
         regexp_full_match(cx, '[A-Za-z0-9+/]*=*') AND length(rtrim(cx, '=')) % 4 <> 1 AS b64_ok
  FROM d),
j AS (
  SELECT b.*, CASE WHEN b64_ok THEN try(decode(from_base64(body || repeat('=', (4 - length(body) % 4) % 4)))) END AS js
  FROM b),
c AS (
  SELECT j.*, CASE WHEN coalesce(json_valid(js), false)
              THEN coalesce(json_type(js) = 'OBJECT' AND json_type(js, '$.data') = 'ARRAY', false)
              ELSE false END AS ctx_ok,
         CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
              AND list_max(list_transform(string_split(ip, '.'), lambda z: CAST(z AS INTEGER))) <= 255
              THEN true ELSE false END AS ip_ok
  FROM j),
r AS (
  SELECT path, ip, time,
         list_filter([CASE WHEN NOT ip_ok THEN 'bad_address' END,
                      CASE WHEN beacon AND cx_raw IS NOT NULL AND NOT ctx_ok THEN 'bad_context' END,
                      CASE WHEN try_strptime(time, '%Y-%m-%dT%H:%M:%S%z') IS NULL THEN 'bad_time' END,
                      CASE WHEN beacon AND eid IS NULL THEN 'no_event_id' END,
                      CASE WHEN NOT beacon THEN 'not_beacon' END], lambda x: x IS NOT NULL) AS reasons
  FROM c)
SELECT path, ip, time, reasons FROM r WHERE len(reasons) > 0
