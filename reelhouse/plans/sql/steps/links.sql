-- uses: usable_credits
SELECT DISTINCT movie_id, name FROM usable_credits
