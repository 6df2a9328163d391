-- Each response with its records, which are null unless the body is an array of objects.
SELECT * EXCLUDE (elements),
       if(len([e FOR e IN elements IF json_type(e) <> 'OBJECT']) = 0, elements, NULL) AS records
FROM (SELECT *, try(if(json_type(body) = 'ARRAY', json_extract(body, '$[*]'), NULL)) AS elements
      FROM feed_responses)
