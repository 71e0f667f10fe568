-- uses: first_listings
SELECT track_id, unit[1] AS danceability, unit[2] AS energy, unit[3] AS acousticness,
    unit[4] AS valence,
    CASE WHEN n[5] < 30 THEN 30 WHEN n[5] > 250 THEN 250 ELSE n[5] END AS tempo,
    unit[6] AS speechiness, unit[7] AS instrumentalness, unit[8] AS liveness,
    CASE WHEN n[9] < 0 THEN 0 WHEN n[9] > 100 THEN 100 ELSE n[9] END AS popularity,
    n[10] AS artist_followers, release_date, n[11] AS top10_dummy, top50_dummy
FROM (
    SELECT *, [CASE WHEN x < 0 THEN 0 WHEN x > 1 THEN 1 ELSE x END FOR x IN n] AS unit
    FROM (
        SELECT track_id, release_date, top50_dummy, [
            CASE WHEN regexp_full_match(x, $NUMERAL) AND isfinite(try_cast(x AS DOUBLE))
                THEN try_cast(x AS DOUBLE) END
            FOR x IN [danceability, energy, acoustics, valence, tempo, speechiness,
                      instrumentalness, liveliness, popularity, artist_followers, top10_dummy]
        ] AS n
        FROM first_listings
    )
)
