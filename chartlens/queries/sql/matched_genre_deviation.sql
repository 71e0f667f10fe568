-- uses: matched_track_genres as live_track_genres, genre_deviation
SELECT * FROM genre_deviation
