-- uses: scored_entries
SELECT * EXCLUDE (points) RENAME (genre AS genre_harmonized) FROM scored_entries
