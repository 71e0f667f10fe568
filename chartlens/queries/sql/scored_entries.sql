-- uses: charts_clean, track_audio_dimension, track_genre_dimension
SELECT *, points[1] + points[2] + points[3] + points[4] + points[5] + points[6] AS success_score
FROM (
    SELECT c.*, a.* EXCLUDE (track_id), coalesce(genre_harmonized, 'Other') AS genre, [
        coalesce(25 * (200 - chart_rank) / 200, 0),
        coalesce(15 * (ln(1 + streams) / nullif(max(ln(1 + streams)) OVER (), 0)), 0),
        coalesce(15 * danceability, 0),
        coalesce(15 * energy, 0),
        coalesce(20 * (ln(1 + greatest(artist_followers, 0))
            / nullif(max(ln(1 + greatest(artist_followers, 0))) OVER (), 0)), 0),
        10 * least(greatest(top10_dummy, 0), 1)
    ] AS points
    FROM charts_clean c
    LEFT JOIN track_audio_dimension a USING (track_id)
    LEFT JOIN track_genre_dimension USING (track_id)
)
