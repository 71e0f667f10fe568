-- uses: genre_kpis, filter_choices
WITH means AS (
    SELECT selection, year_filter, genre, market, avg(market_share_percent) AS mean_share,
        avg(growth_momentum_index) AS mean_growth, avg(shannon_diversity) AS mean_diversity
    FROM genre_kpis JOIN filter_choices USING (market, year) GROUP BY ALL
), places AS (
    SELECT selection, year_filter, genre, row_number() OVER (
        PARTITION BY selection, year_filter ORDER BY round(avg(mean_share), 9) DESC, genre) AS place
    FROM means GROUP BY selection, year_filter, genre
)
SELECT selection, year_filter, genre, market, place, mean_share, mean_growth, mean_diversity
FROM means JOIN places USING (selection, year_filter, genre)
WHERE place <= 5
