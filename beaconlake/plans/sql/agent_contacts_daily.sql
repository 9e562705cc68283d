-- Daily agent-related events per agent account, category and action.
SELECT (e.event_time AT TIME ZONE 'UTC')::DATE AS event_date, a.id AS agent_id, e.event_category, e.event_action,
       count(*) AS events, count(DISTINCT e.event_sessionID) AS sessions
FROM tracker_events e JOIN accounts a ON e.event_label = a.id
WHERE contains(e.event_category, 'Agent') AND e.event_time IS NOT NULL
GROUP BY 1, 2, 3, 4
