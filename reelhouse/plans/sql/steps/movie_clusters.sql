-- uses: stored_credit_sets, movie_facts
WITH RECURSIVE traits AS (
    SELECT id, json_array(identities)::VARCHAR AS trait FROM stored_credit_sets
    UNION ALL
    SELECT movie_id, json_array(released, lower(trim(title, ' ')))::VARCHAR
    FROM movie_facts
    WHERE released IS NOT NULL AND trim(title, ' ') <> ''
), labels(id, label) USING KEY (id) AS (
    SELECT id, id FROM movies
    UNION ALL
    SELECT t.id, min(offer.label)
    FROM (SELECT trait, min(label) AS label FROM labels JOIN traits USING (id) GROUP BY trait) offer
    JOIN traits t USING (trait) JOIN recurring.labels known ON known.id = t.id
    WHERE offer.label < known.label
    GROUP BY t.id
)
SELECT id, label AS cluster_id, count(*) OVER (PARTITION BY label) AS cluster_size FROM labels
