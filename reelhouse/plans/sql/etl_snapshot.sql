-- uses: latest_movies
SELECT * EXCLUDE (run_id) FROM latest_movies
