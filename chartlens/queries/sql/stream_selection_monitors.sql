-- uses: live_leaderboard, genre_deviation
SELECT *, slot_start = max(slot_start) OVER (PARTITION BY selection, panel) AS is_current
FROM (
    SELECT selection, slot_start, 'board' AS panel, place, track_name AS label,
        popularity::DOUBLE AS figure, market, artist, NULL AS status
    FROM live_leaderboard
    UNION ALL
    SELECT selection, slot_start, 'deviation', place, genre, deviation, NULL, NULL, status
    FROM genre_deviation
)
