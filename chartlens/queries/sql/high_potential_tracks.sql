-- uses: recent_entries
SELECT track_id, market, sum(streams) AS total_streams, avg(chart_rank) AS mean_rank,
    arg_min(title, row_id) AS track_name, arg_min(artist, row_id) AS artist,
    arg_min(genre, row_id) AS genre_harmonized, max(year) AS year,
    avg(success_score) AS success_score, arg_min(danceability, row_id) AS danceability,
    arg_min(energy, row_id) AS energy, arg_min(valence, row_id) AS valence
FROM recent_entries
GROUP BY track_id, market
HAVING sum(streams) >= 1000
