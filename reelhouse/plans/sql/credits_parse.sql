-- uses: credit_documents
SELECT run_id, page, pos, id, doc IS NOT NULL AS fetch_ok,
       len(cast_list) AS cast_size, len(crew_list) AS crew_size,
       cast_list[1] ->> 'name' AS first_cast_name, crew_list[1] ->> 'name' AS first_crew_name
FROM credit_documents
