-- The 13-column events hub extracted from raw lines.
WITH l AS (SELECT row_number() OVER () AS line, ip, time, path, CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND list_max(list_transform(string_split(ip, '.'), lambda z: CAST(z AS INTEGER))) <= 255 THEN list_reduce(list_transform(string_split(ip, '.'), lambda z: CAST(z AS BIGINT)), lambda a, b: a * 256 + b) END AS v FROM pixel_log),
g AS (
  SELECT l.line, any_value(r.country) AS country, any_value(r.subdivision) AS subdivision, any_value(r.city) AS city,
         count(r.ip_start) > 0 AS matched
  FROM l LEFT JOIN ip_ranges r ON l.v BETWEEN r.ip_start AND r.ip_end GROUP BY 1)
SELECT CASE WHEN g.matched THEN concat_ws(', ', coalesce(g.country, ''), coalesce(g.subdivision, ''), coalesce(g.city, '')) ELSE '' END AS event_ip_to_locality,
  l.ip AS event_ip, try_strptime(time, '%Y-%m-%dT%H:%M:%S%z') AS event_time,
  url_decode(replace(nullif(regexp_extract(path, '^[^?]*\?(?:[^&]*&)*?se_ca=([^&]+)', 1), ''), '+', ' ')) AS event_category,
  url_decode(replace(nullif(regexp_extract(path, '^[^?]*\?(?:[^&]*&)*?tz=([^&]+)', 1), ''), '+', ' ')) AS event_tz,
  url_decode(replace(nullif(regexp_extract(path, '^[^?]*\?(?:[^&]*&)*?se_ac=([^&]+)', 1), ''), '+', ' ')) AS event_action,
  url_decode(replace(nullif(regexp_extract(path, '^[^?]*\?(?:[^&]*&)*?se_la=([^&]+)', 1), ''), '+', ' ')) AS event_label,
  url_decode(replace(nullif(regexp_extract(path, '^[^?]*\?(?:[^&]*&)*?sid=([^&]+)', 1), ''), '+', ' ')) AS event_sessionID,
  url_decode(replace(nullif(regexp_extract(path, '^[^?]*\?(?:[^&]*&)*?fp=([^&]+)', 1), ''), '+', ' ')) AS event_visitorID,
  url_decode(replace(nullif(regexp_extract(path, '^[^?]*\?(?:[^&]*&)*?p=([^&]+)', 1), ''), '+', ' ')) AS event_platform_type,
  url_decode(replace(nullif(regexp_extract(path, '^[^?]*\?(?:[^&]*&)*?aid=([^&]+)', 1), ''), '+', ' ')) AS event_aid,
  url_decode(replace(nullif(regexp_extract(path, '^[^?]*\?(?:[^&]*&)*?url=([^&]+)', 1), ''), '+', ' ')) AS event_url,
  url_decode(replace(nullif(regexp_extract(path, '^[^?]*\?(?:[^&]*&)*?refr=([^&]+)', 1), ''), '+', ' ')) AS event_refr
FROM l JOIN g USING (line)
