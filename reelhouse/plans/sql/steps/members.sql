-- uses: credit_documents
-- Every element of every cast and crew list, with whether it spoils its list.
SELECT *, json_type(member) IS DISTINCT FROM 'OBJECT' OR coalesce(
              json_type(member, 'name') = 'NULL' OR CASE side
                  WHEN 'cast' THEN json_type(member, 'character') = 'NULL'
                      OR (member ->> 'cast_id') IS NOT NULL AND cast_id IS NULL
                      OR (member ->> 'order') IS NOT NULL AND cast_order IS NULL
                  ELSE json_type(member, 'department') = 'NULL' OR json_type(member, 'job') = 'NULL'
              END, false) AS bad
FROM (
    SELECT *, CASE WHEN side = 'cast' AND (member ->> 'cast_id') SIMILAR TO '-?[0-9]+([.]0+)?'
                   THEN try_cast(member ->> 'cast_id' AS BIGINT) END AS cast_id,
           CASE WHEN side = 'cast' AND (member ->> 'order') SIMILAR TO '-?[0-9]+([.]0+)?'
                THEN try_cast(member ->> 'order' AS BIGINT) END AS cast_order
    FROM (
        SELECT run_id, page, pos, id AS movie_id, side,
               (generate_subscripts(list, 1) - 1)::INT AS member_no, unnest(list) AS member
        FROM (
            SELECT *, 'cast' AS side, cast_list AS list FROM credit_documents
            UNION ALL
            SELECT *, 'crew', crew_list FROM credit_documents
        )
    )
)
