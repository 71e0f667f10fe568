-- uses: genre_kpis, selections
SELECT selection, genre, count(*) AS kpi_rows, avg(market_share_percent) AS historical_share,
    row_number() OVER (PARTITION BY selection ORDER BY round(historical_share, 9) DESC, genre)
        AS place
FROM genre_kpis JOIN selections USING (market)
GROUP BY selection, genre
