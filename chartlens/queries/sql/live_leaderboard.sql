-- uses: catalog_slot_tracks, selections, markets
SELECT selection, slot_start, row_number() OVER (
        PARTITION BY selection, slot_start ORDER BY popularity DESC, line_up, item_no) AS place,
    market, track_name, artist, popularity, image_url
FROM (
    SELECT * FROM catalog_slot_tracks JOIN selections USING (market) JOIN markets USING (market)
    WHERE requested = CASE WHEN selection = market THEN 12 ELSE 7 END
    QUALIFY row_number() OVER (
        PARTITION BY selection, slot_start, track_name || '_' || artist
        ORDER BY line_up, item_no) = 1
)
QUALIFY place <= 20
