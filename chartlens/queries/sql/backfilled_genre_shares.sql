-- uses: scored_entries, genre_backfill
WITH known AS (
    SELECT market, year, genre,
        100 * sum(streams) / sum(sum(streams)) OVER (PARTITION BY market, year) AS share_before
    FROM scored_entries GROUP BY market, year, genre
), backfilled AS (
    SELECT market, year, genre,
        100 * sum(streams) / sum(sum(streams)) OVER (PARTITION BY market, year) AS share_after
    FROM charts_clean JOIN genre_backfill USING (track_id) GROUP BY market, year, genre
)
SELECT market, year, genre, coalesce(share_before, 0) AS share_before,
    coalesce(share_after, 0) AS share_after
FROM known FULL JOIN backfilled USING (market, year, genre)
