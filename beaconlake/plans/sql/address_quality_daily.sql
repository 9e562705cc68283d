-- Daily lines and addresses per kind of client address.
SELECT (try_strptime(time, '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC')::DATE AS event_date,
  CASE WHEN CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND list_max(list_transform(string_split(ip, '.'), lambda z: CAST(z AS INTEGER))) <= 255 THEN list_reduce(list_transform(string_split(ip, '.'), lambda z: CAST(z AS BIGINT)), lambda a, b: a * 256 + b) END IS NOT NULL THEN 'ipv4' WHEN ip IN ('-', '') THEN 'missing' WHEN contains(ip, ',') THEN 'list' ELSE 'invalid' END AS kind,
  count(*) AS lines, count(DISTINCT ip) AS addresses
FROM pixel_log WHERE try_strptime(time, '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL GROUP BY 1, 2
