-- uses: genre_kpis
SELECT year, market, count(*) AS genres, avg(market_share_percent) AS mean_genre_share
FROM genre_kpis GROUP BY ALL
