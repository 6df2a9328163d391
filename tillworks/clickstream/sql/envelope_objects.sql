-- The envelopes whose body is a JSON object.
SELECT envelope_id, run_at, try_cast(body AS JSON) AS document
FROM feed_envelopes
WHERE try(json_type(body)) = 'OBJECT'
