-- Valid IPv4 addresses outside every range.
WITH a AS (SELECT ip, count(*) AS lines, CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND list_max(list_transform(string_split(ip, '.'), lambda z: CAST(z AS INTEGER))) <= 255 THEN list_reduce(list_transform(string_split(ip, '.'), lambda z: CAST(z AS BIGINT)), lambda a, b: a * 256 + b) END AS v FROM pixel_log GROUP BY ip)
SELECT a.ip, a.v AS ip_value, a.lines FROM a
WHERE a.v IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ip_ranges r WHERE a.v BETWEEN r.ip_start AND r.ip_end)
