-- uses: scored_entries, market_trends, genre_kpis, high_potential_tracks, kpi_validation
SELECT e.*, total_streams,
    (SELECT count(*) FROM genre_kpis k WHERE k.market = e.market AND k.year = e.year) AS kpi_rows,
    (SELECT count(*) FROM high_potential_tracks h WHERE h.market = e.market AND h.year = e.year)
        AS high_potential_rows
FROM (
    SELECT market, year, count(*) AS entries, avg(success_score) AS mean_score
    FROM scored_entries GROUP BY ALL
) e
JOIN market_trends USING (market, year)
WHERE (SELECT bool_and(passed) FROM kpi_validation)
