-- uses: first_entries, track_genre_dimension
SELECT market, year, genre, entries, streams_total,
    100 * streams_total / sum(streams_total) OVER w AS share_percent,
    0 - sum(p * ln(p)) OVER w AS diversity
FROM (
    SELECT market, year, coalesce(genre_harmonized, 'Other') AS genre, count(*) AS entries,
        sum(streams) AS streams_total,
        count(*) / sum(count(*)) OVER (PARTITION BY market, year) AS p
    FROM first_entries LEFT JOIN track_genre_dimension USING (track_id)
    WHERE track_id IS NOT NULL AND streams > 0
    GROUP BY market, year, genre
)
WINDOW w AS (PARTITION BY market, year)
