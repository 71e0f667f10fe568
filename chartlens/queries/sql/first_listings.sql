SELECT regexp_extract(uri, $TRACK_ID, 1) AS track_id, *,
    regexp_replace(lower(replace(genre, $DOTTED_I)), $OUTER_SPACE, '', 'g') AS style
FROM track_database
WHERE regexp_matches(uri, $TRACK_ID)
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY row_id) = 1
