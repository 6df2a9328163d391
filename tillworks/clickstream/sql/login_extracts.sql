SELECT envelope_id,
       row_number() OVER (PARTITION BY envelope_id ORDER BY login_time, user_id)::INTEGER
           AS position,
       user_id, login_time
FROM feed_envelopes
JOIN feed_logins
    ON login_time::DATE BETWEEN coalesce(start_date, run_at::DATE)
                            AND coalesce(end_date, run_at::DATE)
QUALIFY position <= coalesce(nullif(row_limit, 0), 50)
