-- Hourly lines, health checks, beacons and distinct lines per collector.
SELECT date_trunc('hour', try_strptime(time, '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC')::TIMESTAMPTZ AS hour_start, host, count(*) AS lines,
  count(*) FILTER (WHERE path = '/') AS health_checks, count(*) FILTER (WHERE starts_with(path, '/i?')) AS beacons,
  count(DISTINCT (remote, "user", method, path, code, size, referer, agent, ip, host, time)) AS distinct_lines
FROM pixel_log WHERE try_strptime(time, '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL GROUP BY 1, 2
