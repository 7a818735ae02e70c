-- uses: movie_clusters
FROM movie_clusters
