-- uses: catalog_feed_tracks, listener_feed_tracks
SELECT *, 100 * responses / sum(responses) OVER (PARTITION BY fetch_day, feed, market)
    AS response_percent
FROM (
    SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_day, feed, market,
        CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status = 429 THEN 'rate_limited'
            WHEN http_status BETWEEN 500 AND 599 THEN 'server_error'
            WHEN http_status <> 200 THEN 'refused'
            WHEN response_id IN (
                SELECT response_id FROM catalog_feed_tracks
                UNION SELECT response_id FROM listener_feed_tracks) THEN 'ok'
            ELSE 'no_tracks' END AS outcome,
        CASE WHEN feed = 'catalog' THEN coalesce(catalog_code, 'DE') ELSE listener_country END
            AS feed_target,
        count(DISTINCT response_id) AS responses
    FROM feed_responses LEFT JOIN market_codes USING (market) GROUP BY ALL
)
