-- uses: parsed_responses
WITH checked AS (
    SELECT feed, ds, run_no,
           CASE WHEN http_status IS NULL THEN 'no answer'
                WHEN http_status <> 200 THEN 'HTTP ' || http_status
                WHEN records IS NULL THEN 'broken body' END AS problem
    FROM parsed_responses
    WHERE feed IN ('logins', 'views', 'checkouts')
)
SELECT feed, ds, count(*) AS n_attempts, count(problems) AS n_failed_attempts,
       sum(n)::BIGINT AS n_responses, sum(n_failed)::BIGINT AS n_failed_responses,
       min(run_no) FILTER (n_failed = 0) AS first_good_run,
       arg_max(problems, run_no) AS last_problems
FROM (SELECT feed, ds, run_no, count(*) AS n, count(problem) AS n_failed,
             string_agg(DISTINCT problem, ',' ORDER BY problem) AS problems
      FROM checked
      GROUP BY ALL)
GROUP BY feed, ds
