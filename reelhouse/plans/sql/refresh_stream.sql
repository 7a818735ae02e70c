-- uses: latest_movies
FROM latest_movies
