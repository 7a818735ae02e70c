-- uses: page_documents
SELECT run_id, page, if(fetched_at IS NULL, 404, status) AS status, error,
       length(body) AS body_chars, coalesce(len(json_extract(doc, '$.results[*]')), 0) AS entries
FROM (SELECT run_id, unnest(range(1, max(page) + 1)) AS page FROM page_responses GROUP BY run_id)
LEFT JOIN page_documents USING (run_id, page)
