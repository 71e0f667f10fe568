-- uses: live_genre_share, historical_genre_share
SELECT selection, slot_start, genre, historical_share, current_share,
    current_share - historical_share AS deviation,
    CASE WHEN round(deviation, 9) > 2 THEN 'BOOMING' WHEN round(deviation, 9) < -2 THEN 'DECLINING'
        ELSE 'STABLE' END AS status,
    row_number() OVER (
        PARTITION BY selection, slot_start ORDER BY round(abs(deviation), 9) DESC, genre) AS place
FROM live_genre_share JOIN historical_genre_share USING (selection, genre)
