-- uses: loaded_credits
SELECT * EXCLUDE (page, pos) FROM loaded_credits
