-- Each credits response once, with its body as JSON if the fetch gave an object.
SELECT *, coalesce(json_extract(doc, '$.cast[*]'), []) AS cast_list,
       coalesce(json_extract(doc, '$.crew[*]'), []) AS crew_list
FROM (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN
                  CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END
              END AS doc
    FROM (SELECT DISTINCT * FROM credit_responses)
)
