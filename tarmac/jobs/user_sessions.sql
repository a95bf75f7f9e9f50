-- Sessions of each user's distinct events; a gap of more than six hours starts a new one.
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases
FROM (SELECT *, sum(is_new) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS number
      FROM (SELECT *, CASE WHEN ts <= lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 6 HOUR THEN 0 ELSE 1 END AS is_new
            FROM (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL)))
GROUP BY user_id, number
