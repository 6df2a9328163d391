-- uses: feed_events
SELECT user_id, sum(list_sum(per_hour))::BIGINT AS n_events, count(*) AS active_days,
       count(*) FILTER (len(per_hour) > 8 OR list_max(per_hour) > 15) AS suspect_days,
       max(len(per_hour)) AS most_hours_in_a_day,
       max(list_max(per_hour))::BIGINT AS most_events_in_an_hour
FROM (SELECT user_id, map_values(histogram(hour(event_time))) AS per_hour
      FROM feed_events
      WHERE user_id IS NOT NULL AND event_time IS NOT NULL
      GROUP BY user_id, event_time::DATE)
GROUP BY user_id
HAVING suspect_days > 0
