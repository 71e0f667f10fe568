-- uses: catalog_feed_tracks
SELECT to_timestamp(epoch_us(fetched_at) // 900000000 * 900) AS slot_start, *
FROM catalog_feed_tracks
QUALIFY rank() OVER (
    PARTITION BY slot_start, market, requested ORDER BY fetched_at DESC, response_id DESC) = 1
