-- uses: envelope_objects
WITH members AS (
    SELECT envelope_id, unnest(json_keys(document)) AS key_name,
           unnest(json_extract(document, '$.*')) AS value,
           generate_subscripts(json_keys(document), 1) AS place
    FROM envelope_objects
)
SELECT DISTINCT ON (envelope_id, key_name) envelope_id, key_name,
       if(json_type(value) = 'ARRAY', json_array_length(value), NULL)::BIGINT AS n_records
FROM members
ORDER BY envelope_id, key_name, place DESC
