-- uses: scored_entries
SELECT market, year, genre, row_number() OVER (
        PARTITION BY market, year, genre ORDER BY round(mean_score, 9) DESC, track_id) AS place,
    track_id, chart_days, total_streams, mean_score, genre_share
FROM (
    SELECT market, year, genre, track_id, count(*) AS chart_days, sum(streams) AS total_streams,
        avg(success_score) AS mean_score,
        100 * sum(streams) / sum(sum(streams)) OVER (PARTITION BY market, year, genre)
            AS genre_share
    FROM scored_entries GROUP BY market, year, genre, track_id
)
WHERE total_streams >= 1000
QUALIFY place <= 20
