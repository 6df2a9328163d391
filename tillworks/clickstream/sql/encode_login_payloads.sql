SELECT ds, user_id,
       json_object(
           'user_id', user_id, 'login_time', strftime(login_time, '%Y-%m-%dT%H:%M:%S'),
           'device', device, 'browser', browser, 'referrer', referrer,
           'session_duration', session_duration, 'geo_location', geo_location,
           'is_new_user', is_new_user)::VARCHAR AS payload
FROM feed_logins
