-- uses: genre_kpis, charts_enriched, high_potential_tracks, market_trends, kpi_validation
SELECT * REPLACE (coalesce(streams_sum, 0) AS streams_sum),
    (SELECT bool_and(passed) FROM kpi_validation) AS written
FROM (
    SELECT 'genre_kpis' AS output_name, count(*) AS row_count, 11 AS column_count,
        sum(streams_total) AS streams_sum
    FROM genre_kpis
    UNION ALL SELECT 'charts_enriched', count(*), 28, sum(streams) FROM charts_enriched
    UNION ALL SELECT 'high_potential_tracks', count(*), 12, sum(total_streams)
        FROM high_potential_tracks
    UNION ALL SELECT 'market_trends', count(*), 4, sum(total_streams) FROM market_trends
)
