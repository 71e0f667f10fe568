-- uses: scored_entries
SELECT coalesce(market, 'ALL') AS market, coalesce(year::VARCHAR, 'ALL') AS year_label,
    count(*) AS entries, 100 * avg(is_known::INT) AS matched_percent,
    100 * avg((genre <> 'Other')::INT) AS known_genre_percent,
    100 * avg((is_known AND genre = 'Other')::INT) AS matched_other_percent,
    100 * avg((genre = 'Other')::INT) AS all_other_percent,
    (SELECT 100 * avg((genre_harmonized = 'Other')::INT) FROM track_genre_dimension)
        AS database_other_percent
FROM (SELECT *, track_id IN (SELECT track_id FROM first_listings) AS is_known FROM scored_entries)
GROUP BY CUBE (market, year)
HAVING count(*) > 0
