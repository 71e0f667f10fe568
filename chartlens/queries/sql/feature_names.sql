SELECT ['danceability', 'energy', 'acousticness', 'valence', 'tempo', 'speechiness',
        'instrumentalness', 'liveness'] AS features
