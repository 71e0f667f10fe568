-- uses: first_listings, rule_matches
SELECT track_id, genre AS raw_genre, coalesce(label, 'Other') AS genre_harmonized
FROM first_listings LEFT JOIN (SELECT * FROM rule_matches WHERE wins) USING (track_id)
