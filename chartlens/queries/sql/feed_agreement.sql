-- uses: live_track_genres
WITH paired AS (
    SELECT slot_start::DATE AS fetch_day, *,
        regexp_replace(lower(replace(track_name, $DOTTED_I)), $OUTER_SPACE, '', 'g') AS name_key,
        regexp_replace(lower(replace(split_part(artist, ',', 1), $DOTTED_I)), $OUTER_SPACE, '', 'g')
            AS artist_key,
        CASE WHEN name_key <> '' AND artist_key <> '' THEN [name_key, artist_key] END AS song
    FROM live_track_genres
    QUALIFY count(DISTINCT feed) OVER (PARTITION BY slot_start, market) = 2
), days AS (
    SELECT fetch_day, market, count(DISTINCT slot_start) AS slots,
        count(DISTINCT song) FILTER (feed = 'catalog') AS catalog_songs,
        count(DISTINCT song) FILTER (feed = 'listener') AS listener_songs,
        catalog_songs + listener_songs - count(DISTINCT song) AS shared_songs,
        count(*) FILTER (feed = 'catalog') AS catalog_rows,
        count(*) FILTER (feed = 'listener') AS listener_rows
    FROM paired GROUP BY fetch_day, market
), gaps AS (
    SELECT fetch_day, market, genre,
        abs(sum(if(feed = 'catalog', 100 / catalog_rows, -100 / listener_rows))) AS gap
    FROM paired JOIN days USING (fetch_day, market) GROUP BY ALL
)
SELECT fetch_day, market, slots, catalog_songs, listener_songs, shared_songs,
    sum(gap) / 2 AS genre_gap
FROM days JOIN gaps USING (fetch_day, market) GROUP BY ALL
