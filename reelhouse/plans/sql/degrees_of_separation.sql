-- uses: links
WITH RECURSIVE reached(name, degrees) USING KEY (name) AS (
    (SELECT name, 0 FROM usable_credits WHERE job = 'Director'
     GROUP BY name ORDER BY count(DISTINCT movie_id) DESC, name LIMIT 1)
    UNION ALL
    SELECT DISTINCT name, degrees + 1
    FROM (SELECT DISTINCT movie_id, degrees FROM reached JOIN links USING (name))
    JOIN links USING (movie_id) ANTI JOIN recurring.reached USING (name)
)
SELECT DISTINCT name, degrees FROM links LEFT JOIN reached USING (name)
