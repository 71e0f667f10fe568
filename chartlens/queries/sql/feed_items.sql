SELECT response_id, fetched_at, feed, market, requested, unnest(items) AS item,
    generate_subscripts(items, 1) AS item_no
FROM (
    SELECT *, CASE WHEN feed = 'catalog' THEN json_extract(body, '$$.tracks.items[*]')
        WHEN feed = 'listener' AND NOT json_exists(body, '/error')
            THEN json_extract(body, '$$.tracks.track[*]') END AS items
    FROM (
        SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS body
        FROM feed_responses WHERE http_status = 200
    )
)
