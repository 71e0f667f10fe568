-- uses: catalog_feed_tracks, listener_feed_tracks, track_genre_dimension, charts_clean
WITH keyed AS (
    SELECT track_id, is_live,
        regexp_replace(lower(replace(title, $DOTTED_I)), $OUTER_SPACE, '', 'g') AS name_key,
        regexp_replace(lower(replace(split_part(artist, ',', 1), $DOTTED_I)), $OUTER_SPACE, '', 'g')
            AS artist_key
    FROM (
        SELECT regexp_extract(uri, $TRACK_ID, 1) AS track_id, false AS is_live, title, artist
        FROM track_database
        UNION ALL SELECT NULL, true, track_name, artist FROM catalog_feed_tracks
        UNION ALL SELECT NULL, true, track_name, artist FROM listener_feed_tracks
    )
    WHERE name_key <> '' AND artist_key <> ''
), known AS (
    SELECT DISTINCT name_key, artist_key, track_id, genre_harmonized, n
    FROM keyed JOIN track_genre_dimension USING (track_id)
    LEFT JOIN (SELECT track_id, count(*) AS n FROM charts_clean GROUP BY ALL) USING (track_id)
)
SELECT name_key, artist_key, mentions, count(track_id) AS matches, min(track_id) AS track_id,
    arg_min(genre_harmonized, track_id) AS known_genre, coalesce(sum(n), 0)::BIGINT AS chart_rows
FROM (SELECT name_key, artist_key, count(*) AS mentions FROM keyed WHERE is_live GROUP BY ALL)
LEFT JOIN known USING (name_key, artist_key)
GROUP BY ALL
