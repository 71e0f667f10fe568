-- uses: genre_kpis, market_trends, high_potential_tracks
WITH summaries AS (
    SELECT 'genre_kpis' AS mart, concat_ws('|', market, year, genre) AS item, to_json(k) AS fields
    FROM genre_kpis k
    UNION ALL
    SELECT 'market_trends', concat_ws('|', year, market), to_json(t) FROM market_trends t
    UNION ALL
    SELECT 'high_potential_tracks', concat_ws('|', track_id, market), to_json(h)
    FROM (SELECT * EXCLUDE (track_name, artist) FROM high_potential_tracks) h
)
SELECT mart, item, name, fields ->> name AS text,
    CASE WHEN json_type(fields -> name) <> 'VARCHAR' THEN (fields ->> name)::DOUBLE END AS number
FROM (SELECT *, unnest(json_keys(fields)) AS name FROM summaries)
