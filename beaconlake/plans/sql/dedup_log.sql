-- The log with one line per event id and one per identical other line.
WITH l AS (SELECT *, url_decode(replace(nullif(regexp_extract(path, '^[^?]*\?(?:[^&]*&)*?eid=([^&]+)', 1), ''), '+', ' ')) AS eid, try_strptime(time, '%Y-%m-%dT%H:%M:%S%z') AS t FROM pixel_log),
k AS (
  SELECT *, row_number() OVER (PARTITION BY eid ORDER BY t IS NULL, t, path, ip, time, remote, agent, referer, host, "user", method, code, size) AS rn
  FROM l WHERE eid IS NOT NULL)
SELECT remote, "user", method, path, code, size, referer, agent, ip, host, time FROM k WHERE rn = 1
UNION ALL
SELECT DISTINCT remote, "user", method, path, code, size, referer, agent, ip, host, time FROM l WHERE eid IS NULL
