-- uses: high_potential_tracks
SELECT *, row_number() OVER (
    PARTITION BY market ORDER BY hits DESC, total_streams DESC, artist_name) AS place
FROM (
    SELECT market, artist_name, count(*) AS tracks, count(*) FILTER (success_score >= 65) AS hits,
        sum(total_streams) AS total_streams, avg(success_score) AS mean_score,
        max(success_score) AS best_score
    FROM (
        SELECT DISTINCT *,
            regexp_replace(unnest(string_split(artist, ',')), $OUTER_SPACE, '', 'g') AS artist_name
        FROM high_potential_tracks
    )
    WHERE artist_name <> '' GROUP BY ALL
)
