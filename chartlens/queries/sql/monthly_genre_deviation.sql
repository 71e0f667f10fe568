-- uses: historical_genre_share
SELECT m.*, historical_share, month_share - historical_share AS deviation,
    CASE WHEN round(deviation, 9) > 2 THEN 'BOOMING' WHEN round(deviation, 9) < -2 THEN 'DECLINING'
        ELSE 'STABLE' END AS status
FROM (
    SELECT market, date_trunc('month', chart_date)::DATE AS month_start, genre,
        sum(streams) AS streams,
        100 * sum(streams) / sum(sum(streams)) OVER (PARTITION BY market, month_start)
            AS month_share
    FROM scored_entries GROUP BY market, month_start, genre
) m
JOIN historical_genre_share h ON h.selection = m.market AND h.genre = m.genre
