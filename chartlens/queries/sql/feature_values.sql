-- uses: scored_entries, feature_names
SELECT row_id, market, year, genre, streams, success_score,
    unnest((SELECT features FROM feature_names)) AS feature,
    unnest([danceability, energy, acousticness, valence, tempo, speechiness, instrumentalness,
            liveness]) AS x
FROM scored_entries
