-- uses: catalog_feed_tracks, markets
WITH latest AS (
    SELECT * FROM catalog_feed_tracks JOIN markets USING (market) WHERE requested = 7
    QUALIFY rank() OVER (PARTITION BY market ORDER BY fetched_at DESC, response_id DESC) = 1
), once AS (
    SELECT * FROM latest
    QUALIFY row_number() OVER (
        PARTITION BY track_name || '_' || artist ORDER BY line_up, item_no) = 1
)
SELECT row_number() OVER (ORDER BY popularity DESC, line_up, item_no) AS place, market, response_id,
    fetched_at, track_name, artist, popularity, image_url
FROM once QUALIFY place <= 20
