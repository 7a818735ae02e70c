-- uses: links
WITH RECURSIVE labels(movie_id, label) USING KEY (movie_id) AS (
    SELECT DISTINCT movie_id, movie_id FROM links
    UNION ALL
    SELECT l.movie_id, min(offer.label)
    FROM (
        SELECT name, min(label) AS label FROM labels JOIN links USING (movie_id) GROUP BY name
    ) offer
    JOIN links l USING (name) JOIN recurring.labels known ON known.movie_id = l.movie_id
    WHERE offer.label < known.label
    GROUP BY l.movie_id
)
SELECT DISTINCT name, label AS component_id, count(DISTINCT name) OVER w AS people,
       count(DISTINCT movie_id) OVER w AS movies
FROM links JOIN labels USING (movie_id)
WINDOW w AS (PARTITION BY label)
