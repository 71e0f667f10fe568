-- uses: catalog_slot_tracks, stream_listener_slots, hint_words, markets
SELECT slot_start, market, feed, item_no, response_id, track_name, artist, weight::DOUBLE AS weight,
    coalesce((
        SELECT arg_min(label, priority) FROM hint_words
        WHERE contains(lower(replace(track_name || ' ' || artist, $DOTTED_I)), word)
    ), 'Other') AS genre
FROM (
    SELECT *, 'catalog' AS feed, 1.0 AS weight FROM catalog_slot_tracks
    UNION ALL BY NAME
    SELECT *, 'listener' AS feed, 1.2 AS weight FROM stream_listener_slots
) JOIN markets USING (market)
WHERE requested = 10 AND item_no <= 10
