-- uses: selections, live_track_genres, deviation_summary, live_leaderboard
SELECT selection, slot_start, coalesce(catalog, 0) AS catalog_tracks,
    coalesce(listener, 0) AS listener_tracks, coalesce(genres, 0) AS compared_genres,
    coalesce(board, 0) AS board_rows, deviation_index,
    CASE WHEN catalog IS NULL THEN 'no_live_data' WHEN genres IS NULL THEN 'no_common_genre'
        ELSE 'compared' END AS outcome
FROM (
    SELECT DISTINCT selection, time_bucket(INTERVAL 15 MINUTE, fetched_at) AS slot_start
    FROM feed_responses JOIN selections USING (market)
)
LEFT JOIN (
    SELECT selection, slot_start, count(*) FILTER (feed = 'catalog') AS catalog,
        count(*) FILTER (feed = 'listener') AS listener
    FROM live_track_genres JOIN selections USING (market) GROUP BY ALL
) USING (selection, slot_start)
LEFT JOIN deviation_summary USING (selection, slot_start)
LEFT JOIN (SELECT selection, slot_start, count(*) AS board FROM live_leaderboard GROUP BY ALL)
    USING (selection, slot_start)
