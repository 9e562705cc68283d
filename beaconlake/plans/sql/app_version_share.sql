-- Daily lines and devices per mobile app version.
WITH l0 AS (
  SELECT row_number() OVER () AS line, *, '&' || regexp_extract(path, '^[^?]*\?(.*)$', 1) AS q FROM pixel_log),
d AS (
  SELECT l0.*, translate(replace(replace(url_decode(url_decode(url_decode(
           nullif(regexp_extract(q, '&cx=([^&]+)', 1), '')))), chr(13), ''), chr(10), ''), '-_', '+/') AS cx
  FROM l0),
b AS (
  SELECT d.*, rtrim(cx, '=') AS body,
         regexp_full_match(cx, '[A-Za-z0-9+/]*=*') AND length(rtrim(cx, '=')) % 4 <> 1 AS b64_ok
  FROM d),
j AS (
  SELECT b.*, CASE WHEN b64_ok THEN try(decode(from_base64(body || repeat('=', (4 - length(body) % 4) % 4)))) END AS js
  FROM b),
ctx AS (
  SELECT j.*, CASE WHEN coalesce(json_valid(js), false) AND json_type(js) = 'OBJECT'
                        AND json_type(js, '$.data') = 'ARRAY'
                   THEN CAST(json_extract(js, '$.data') AS JSON[]) END AS entries
  FROM j),
e AS (
  SELECT line, path, time, unnest(entries) AS entry, unnest(generate_series(0, len(entries) - 1)) AS pos
  FROM ctx WHERE len(entries) > 0),
ef AS (
  SELECT e.*, CASE WHEN json_type(entry) = 'OBJECT' THEN entry END AS o FROM e),
fields AS (
  SELECT line, path, time, pos,
         json_extract_string(o, '$.schema') AS schema, json_extract_string(o, '$.userId') AS user_id,
         json_extract_string(o, '$.userType') AS user_type, json_extract_string(o, '$.sId') AS s_id,
         json_extract_string(o, '$.location') AS location,
         CASE WHEN json_type(o, '$.data') = 'OBJECT' THEN json_extract_string(o, '$.data.userId') END AS data_user_id,
         CASE WHEN json_type(o, '$.data') = 'OBJECT' THEN json_extract_string(o, '$.data.device') END AS device,
         CASE WHEN json_type(o, '$.data') = 'OBJECT' THEN json_extract_string(o, '$.data.appVersion') END AS app_version,
         CASE WHEN json_type(o, '$.data') = 'OBJECT' THEN json_extract_string(o, '$.data.osVersion') END AS os_version
  FROM ef),
firsts AS (
  SELECT line, try_strptime(time, '%Y-%m-%dT%H:%M:%S%z') AS t, arg_min(app_version, pos) AS app_version, arg_min(device, pos) AS device
  FROM fields WHERE device IS NOT NULL GROUP BY line, time)
SELECT (t AT TIME ZONE 'UTC')::DATE AS event_date, app_version, count(*) AS lines, count(DISTINCT device) AS devices
FROM firsts WHERE t IS NOT NULL GROUP BY 1, 2
