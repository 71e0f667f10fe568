-- uses: listener_feed_tracks
SELECT *, count(*) OVER slot AS usable_responses
FROM (
    SELECT to_timestamp(epoch_us(fetched_at) // 900000000 * 900) AS slot_start, market, requested,
        response_id, fetched_at, count(*) AS tracks
    FROM listener_feed_tracks GROUP BY ALL
)
WINDOW slot AS (PARTITION BY slot_start, market, requested)
QUALIFY row_number() OVER (slot ORDER BY fetched_at, response_id) = 1
