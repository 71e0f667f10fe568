-- uses: feed_items
SELECT response_id, item_no, fetched_at, market, requested,
    coalesce(item ->> 'name', '') AS track_name,
    coalesce(CASE WHEN json_type(item, '/artist') = 'VARCHAR' THEN item ->> 'artist'
        ELSE item ->> '/artist/name' END, '') AS artist,
    CASE WHEN (item ->> 'playcount') IS NULL THEN 0
        WHEN json_type(item, '/playcount') = 'BIGINT'
            OR regexp_full_match(item ->> 'playcount', '\d+')
            THEN try_cast(item ->> 'playcount' AS BIGINT) END AS playcount,
    1.2::DOUBLE AS weight
FROM feed_items WHERE feed = 'listener'
