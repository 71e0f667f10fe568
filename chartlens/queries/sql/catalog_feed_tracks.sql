-- uses: feed_items
SELECT response_id, item_no, fetched_at, market, requested,
    coalesce(item ->> 'name', 'Unbekannt') AS track_name,
    coalesce(array_to_string(item ->> '$$.artists[*].name', ', '), '') AS artist,
    coalesce(CASE WHEN json_type(item, '/popularity') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(item ->> 'popularity' AS INT) END, 0) AS popularity,
    item ->> '$$.album.images[0].url' AS image_url
FROM feed_items WHERE feed = 'catalog' AND item_no <= requested
