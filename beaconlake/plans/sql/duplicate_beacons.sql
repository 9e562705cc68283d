-- Event ids received on two or more beacon lines.
SELECT url_decode(replace(nullif(regexp_extract(path, '^[^?]*\?(?:[^&]*&)*?eid=([^&]+)', 1), ''), '+', ' ')) AS eid, count(*) AS lines, count(DISTINCT (remote, "user", method, path, code, size, referer, agent, ip, host, time)) AS distinct_lines,
  min(try_strptime(time, '%Y-%m-%dT%H:%M:%S%z')) AS first_receive, max(try_strptime(time, '%Y-%m-%dT%H:%M:%S%z')) AS last_receive
FROM pixel_log WHERE starts_with(path, '/i?') AND url_decode(replace(nullif(regexp_extract(path, '^[^?]*\?(?:[^&]*&)*?eid=([^&]+)', 1), ''), '+', ' ')) IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
