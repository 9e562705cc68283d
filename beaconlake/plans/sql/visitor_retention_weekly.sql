-- Visitors of each first week that are active so many weeks later.
WITH seen AS (SELECT DISTINCT event_visitorID AS v, CAST(date_trunc('week', event_time AT TIME ZONE 'UTC') AS DATE) AS w
              FROM visitor_events WHERE event_visitorID IS NOT NULL AND event_time IS NOT NULL),
     cohort AS (SELECT v, min(w) AS c FROM seen GROUP BY v),
     size AS (SELECT c, count(*) AS n FROM cohort GROUP BY c),
     grid AS (SELECT c, n, unnest(range(0, CAST(((SELECT max(w) FROM seen) - c) // 7 + 1 AS BIGINT))) AS k FROM size)
SELECT g.c AS cohort_week, CAST(k AS INT) AS weeks_since, n AS cohort_visitors, count(s.v) AS active_visitors,
       count(s.v) / n AS retention
FROM grid g JOIN cohort h ON h.c = g.c LEFT JOIN seen s ON s.v = h.v AND s.w = g.c + CAST(7 * k AS INT)
GROUP BY g.c, k, n
