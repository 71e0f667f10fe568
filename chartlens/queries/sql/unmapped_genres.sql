-- uses: track_genre_dimension, charts_clean
SELECT *, row_number() OVER (ORDER BY streams DESC, tracks DESC, style) AS place
FROM (
    SELECT coalesce(style, '') AS style, count(DISTINCT track_id) AS tracks,
        count(streams) AS entries, coalesce(sum(streams), 0) AS streams
    FROM first_listings JOIN track_genre_dimension USING (track_id)
    LEFT JOIN charts_clean USING (track_id)
    WHERE genre_harmonized = 'Other' GROUP BY ALL
)
