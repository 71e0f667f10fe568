-- uses: market_trends, filter_choices
SELECT selection, year_filter, market, year,
    row_number() OVER (PARTITION BY selection, year_filter ORDER BY market, year) AS point_no,
    coalesce(display_name, market) AS market_name, total_streams, market_share_percent
FROM market_trends JOIN filter_choices USING (market, year) LEFT JOIN market_codes USING (market)
