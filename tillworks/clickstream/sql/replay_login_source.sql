-- uses: good_runs
WITH answers AS (
    SELECT ds, run_no, unnest(records) AS r
    FROM (SELECT DISTINCT ON (ds) * FROM good_runs WHERE feed = 'logins' ORDER BY ds, run_no)
)
SELECT ds, run_no, r ->> 'user_id' AS user_id,
       try_cast(r ->> 'login_time' AS TIMESTAMP) AS login_time, r ->> 'device' AS device,
       r ->> 'browser' AS browser, r ->> 'referrer' AS referrer,
       try_cast((r -> 'session_duration')::VARCHAR AS INTEGER) AS session_duration,
       r ->> 'geo_location' AS geo_location,
       try_cast((r -> 'is_new_user')::VARCHAR AS BOOLEAN) AS is_new_user
FROM answers
