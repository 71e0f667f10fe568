-- uses: genre_kpis, filter_choices
SELECT selection, year_filter, count(genre) AS kpi_rows, avg(market_share_percent) AS other_share,
    coalesce(round(other_share, 9) >= 40, false) AS alert
FROM filter_choices LEFT JOIN (SELECT * FROM genre_kpis WHERE genre = 'Other') USING (market, year)
GROUP BY selection, year_filter
