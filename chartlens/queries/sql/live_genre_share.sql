-- uses: live_track_genres, selections
SELECT selection, slot_start, genre, count(*) AS tracks, sum(weight) AS total_weight,
    100 * sum(weight) / sum(sum(weight)) OVER (PARTITION BY selection, slot_start) AS current_share
FROM live_track_genres JOIN selections USING (market)
GROUP BY selection, slot_start, genre
