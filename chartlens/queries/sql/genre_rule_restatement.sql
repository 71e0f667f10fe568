-- uses: scored_entries
WITH drafted AS (
    WITH genre_rules AS (SELECT * FROM genre_rule_drafts) SELECT * FROM ($track_genre_dimension)
)
SELECT market, year, genre AS old_genre, coalesce(genre_harmonized, 'Other') AS new_genre,
    count(DISTINCT track_id) AS tracks, count(*) AS entries, sum(streams) AS streams,
    100 * sum(streams) / sum(sum(streams)) OVER (PARTITION BY market, year) AS share_points
FROM scored_entries LEFT JOIN drafted USING (track_id)
GROUP BY market, year, old_genre, new_genre
QUALIFY old_genre <> new_genre
