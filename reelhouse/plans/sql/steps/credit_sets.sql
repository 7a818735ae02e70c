-- uses: set_entries
-- Each response with its two sets as sorted lists.
SELECT run_id, page, pos, id, doc IS NOT NULL AS fetch_ok,
       json_type(doc, 'cast') = 'ARRAY' AND json_type(doc, 'crew') = 'ARRAY' AS complete,
       coalesce(list(identity ORDER BY identity) FILTER (side = 'cast'), []) AS cast_set,
       coalesce(list(identity ORDER BY identity) FILTER (side = 'crew'), []) AS crew_set
FROM credit_documents LEFT JOIN set_entries USING (run_id, page, pos)
GROUP BY ALL
