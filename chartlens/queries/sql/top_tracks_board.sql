-- uses: high_potential_tracks, selections
SELECT selection, place, track_id, market, coalesce(display_name, market) AS market_name,
    CASE WHEN length(song) > 35 THEN substr(song, 1, 35) || '...' ELSE song END AS track_label,
    CASE WHEN length(act) > 25 THEN substr(act, 1, 25) || '...' ELSE act END AS artist_label,
    'https://play.tunes.example/search/' || replace(url_encode(song || ' ' || act), '%2F', '/')
        AS search_url,
    success_score
FROM (
    SELECT *, coalesce(nullif(track_name, ''), 'Unknown') AS song,
        coalesce(nullif(artist, ''), 'Unknown') AS act,
        row_number() OVER (
            PARTITION BY selection ORDER BY round(success_score, 9) DESC, track_id, market) AS place
    FROM high_potential_tracks JOIN selections USING (market)
) LEFT JOIN market_codes USING (market)
WHERE place <= 20
