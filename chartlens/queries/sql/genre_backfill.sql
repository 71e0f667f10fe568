-- uses: charts_clean, track_genre_dimension
WITH styles AS (
    SELECT track_id, regexp_replace(
        lower(replace(first(track_genre ORDER BY row_id), $DOTTED_I)), $OUTER_SPACE, '', 'g'
    ) AS style
    FROM track_features GROUP BY ALL
), second_source AS (
    SELECT track_id, first(label ORDER BY style <> pattern, priority) AS label
    FROM styles JOIN genre_rules ON contains(style, pattern) GROUP BY ALL
), charted AS (
    SELECT track_id,
        nullif(regexp_replace(split_part(credit, ',', 1), $OUTER_SPACE, '', 'g'), '')
            AS lead_artist,
        nullif(genre_harmonized, 'Other') AS by_database, nullif(label, 'Other') AS by_features
    FROM (SELECT track_id, arg_min(artist, row_id) AS credit FROM charts_clean GROUP BY ALL)
    LEFT JOIN track_genre_dimension USING (track_id)
    LEFT JOIN second_source USING (track_id)
), favourites AS (
    SELECT lead_artist, coalesce(by_database, by_features) AS by_artist
    FROM charted WHERE by_artist IS NOT NULL GROUP BY lead_artist, by_artist
    QUALIFY row_number() OVER (PARTITION BY lead_artist ORDER BY count(*) DESC, by_artist) = 1
)
SELECT track_id, lead_artist, coalesce(by_database, by_features, by_artist, 'Other') AS genre,
    CASE genre WHEN by_database THEN 'database' WHEN by_features THEN 'features'
        WHEN by_artist THEN 'artist' ELSE 'none' END AS genre_source
FROM charted LEFT JOIN favourites USING (lead_artist)
