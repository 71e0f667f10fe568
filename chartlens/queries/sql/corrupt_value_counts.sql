WITH ranges(table_name, column_name, low, high) AS (
    VALUES ('chart_entries', 'chart_rank', 1, 200), ('chart_entries', 'streams', 0, NULL),
        ('track_database', 'tempo', 30, 250), ('track_database', 'popularity', 0, 100),
        ('track_database', 'artist_followers', 0, NULL)
    UNION ALL
    SELECT 'track_database', unnest(['danceability', 'energy', 'acoustics', 'valence',
        'speechiness', 'instrumentalness', 'liveliness', 'top10_dummy']), 0, 1
), cells AS (
    SELECT column_name, coalesce(raw, '') AS raw,
        CASE WHEN regexp_full_match(raw, $NUMERAL) AND isfinite(try_cast(raw AS DOUBLE))
            THEN try_cast(raw AS DOUBLE) END AS x
    FROM (
        SELECT column_name, raw
        FROM chart_entries UNPIVOT INCLUDE NULLS (raw FOR column_name IN (chart_rank, streams))
        UNION ALL
        SELECT column_name, raw
        FROM track_database
        UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
    )
)
SELECT table_name, column_name, count(*) FILTER (raw = '') AS missing,
    count(*) FILTER (raw <> '' AND x IS NULL) AS corrupt, count(*) FILTER (x < low) AS too_low,
    count(*) FILTER (x > high) AS too_high,
    count(*) FILTER (x >= low AND x <= coalesce(high, x)) AS in_range
FROM ranges LEFT JOIN cells USING (column_name) GROUP BY ALL
