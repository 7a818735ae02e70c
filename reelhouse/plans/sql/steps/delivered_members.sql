-- The members, cut to fit, of the delivered lists without a null member or a null text.
WITH deliveries AS (SELECT DISTINCT * FROM incoming_credits)
FROM (
    SELECT 'cast' AS side, arrival_id, seen_at, movie_id, member_no, left(m.name, 255) AS name,
           m.cast_id, left(m.character_name, 255) AS character_name, m.cast_order,
           m.name IS NULL OR m.character_name IS NULL AS bad
    FROM (SELECT *, unnest(cast_members) AS m, generate_subscripts(cast_members, 1) AS member_no
          FROM deliveries)
    UNION ALL BY NAME
    SELECT 'crew' AS side, arrival_id, seen_at, movie_id, member_no, left(m.name, 255) AS name,
           left(m.department, 100) AS department, left(m.job, 100) AS job,
           m.name IS NULL OR m.department IS NULL OR m.job IS NULL AS bad
    FROM (SELECT *, unnest(crew_members) AS m, generate_subscripts(crew_members, 1) AS member_no
          FROM deliveries)
)
QUALIFY NOT bool_or(bad) OVER (PARTITION BY side, arrival_id)
