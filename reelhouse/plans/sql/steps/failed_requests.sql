-- uses: page_documents, credit_documents
SELECT source, run_id, page, pos, id, status, error,
       CASE WHEN status <> 200 THEN 'bad_status'
            WHEN doc IS NULL THEN 'exception'
            WHEN source = 'page' AND NOT json_exists(doc, 'results') THEN 'no_results' END AS cause
FROM (
    SELECT 'page' AS source, -1 AS pos, * FROM page_documents
    UNION ALL BY NAME
    SELECT 'credits' AS source, * FROM credit_documents
)
WHERE cause IS NOT NULL
