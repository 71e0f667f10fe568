SELECT guessed.* REPLACE (coalesce(nullif(known_genre, 'Other'), genre) AS genre)
FROM ($live_track_genres) guessed
LEFT JOIN ($live_track_matching)
    ON name_key = regexp_replace(lower(replace(track_name, $DOTTED_I)), $OUTER_SPACE, '', 'g')
    AND artist_key = regexp_replace(
        lower(replace(split_part(artist, ',', 1), $DOTTED_I)), $OUTER_SPACE, '', 'g')
