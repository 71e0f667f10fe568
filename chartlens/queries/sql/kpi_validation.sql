-- uses: genre_kpis
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'unique_cells' AS check_name, count(*) AS checked,
        count(*) FILTER (n > 1) AS violations, max(n)::DOUBLE AS observed
    FROM (SELECT count(*) AS n FROM genre_kpis GROUP BY market, year, genre)
    UNION ALL
    SELECT 'share_total', count(*), count(*) FILTER (total NOT BETWEEN 99.8 AND 100.2), max(total)
    FROM (SELECT round(sum(market_share_percent), 9) AS total FROM genre_kpis GROUP BY market, year)
    UNION ALL
    SELECT 'growth_varies', count(*), (count(DISTINCT index_growth) < 2)::INT,
        CASE WHEN count(*) > 0 THEN count(DISTINCT index_growth) END
    FROM genre_kpis
    UNION ALL
    SELECT 'base_growth', count(*), count(*) FILTER (index_growth <> 100), max(index_growth)
    FROM genre_kpis WHERE year = (SELECT min(year) FROM analysed_years)
    UNION ALL
    SELECT 'potential_range', count(*), count(*) FILTER (market_potential_score > 150),
        max(market_potential_score)
    FROM genre_kpis
)
