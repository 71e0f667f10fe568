-- uses: track_audio_dimension, feature_names
WITH second_source AS (
    SELECT * FROM track_features WHERE track_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY row_id) = 1
), measured AS (
    SELECT unnest((SELECT features FROM feature_names)) AS feature,
        unnest([d.danceability, d.energy, d.acousticness, d.valence, d.tempo, d.speechiness,
                d.instrumentalness, d.liveness]) AS x,
        unnest([s.danceability, s.energy, s.acousticness, s.valence, s.tempo, s.speechiness,
                s.instrumentalness, s.liveness]) AS raw
    FROM track_audio_dimension d FULL JOIN second_source s USING (track_id)
), clipped AS (
    SELECT feature, x, CASE WHEN raw IS NULL OR isnan(raw) THEN NULL
        WHEN feature = 'tempo' THEN least(greatest(raw, 30), 250)
        ELSE least(greatest(raw, 0), 1) END AS y
    FROM measured
)
SELECT feature, count(x + y) AS both_sides, count(x) FILTER (y IS NULL) AS database_only,
    count(y) FILTER (x IS NULL) AS features_only, count(*) FILTER (abs(x - y) > 1e-9) AS differing,
    avg(abs(x - y)) AS mean_gap, max(abs(x - y)) AS max_gap
FROM (SELECT unnest(features) AS feature FROM feature_names) LEFT JOIN clipped USING (feature)
GROUP BY ALL
