-- The attempts in which every response succeeded, with all their records.
-- uses: parsed_responses
SELECT feed, ds, run_no, flatten(list(records)) AS records
FROM parsed_responses
WHERE feed IN ('logins', 'views', 'checkouts')
GROUP BY feed, ds, run_no
HAVING bool_and(http_status IS NOT DISTINCT FROM 200 AND parsed_responses.records IS NOT NULL)
