-- uses: genre_kpis
SELECT market, year, diversity, growth, success_rate,
    CASE WHEN diversity < 1.2 THEN 'concentrated' WHEN diversity > 1.4 THEN 'fragmented'
        ELSE 'middle' END AS diversity_class,
    CASE WHEN round(growth, 9) < 90 THEN 'shrinking' WHEN round(growth, 9) > 120 THEN 'growing'
        ELSE 'middle' END AS growth_class,
    CASE WHEN success_rate < 25 THEN 'gatekeeper' WHEN success_rate > 35 THEN 'hit'
        ELSE 'middle' END AS success_class,
    best_genre
FROM (
    SELECT market, year, min(shannon_diversity) AS diversity, avg(growth_momentum_index) AS growth,
        first(genre ORDER BY market_potential_score DESC, genre) FILTER (genre <> 'Other')
            AS best_genre
    FROM genre_kpis GROUP BY ALL
) JOIN (
    SELECT market, year, 100 * count(*) FILTER (success_score >= 65) / count(*) AS success_rate
    FROM scored_entries GROUP BY ALL
) USING (market, year)
