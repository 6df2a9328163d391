-- uses: good_runs, feed_events
SELECT DISTINCT ON (feed, ds) *
FROM (SELECT feed, ds, NULL::INTEGER AS run_no, count(*) AS n_records,
             count(DISTINCT user_id) AS n_users
      FROM feed_events
      GROUP BY ALL
      UNION ALL
      SELECT feed, ds, run_no, len(records),
             list_unique([json_extract_string(r, 'user_id') FOR r IN records])::BIGINT
      FROM good_runs)
ORDER BY feed, ds, run_no DESC NULLS LAST
