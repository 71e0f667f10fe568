-- uses: charts_clean
SELECT year, market, sum(streams) AS total_streams,
    round_even(sum(streams) / sum(sum(streams)) OVER (PARTITION BY year) * 100 * 100, 0) / 100
        AS market_share_percent
FROM charts_clean
GROUP BY year, market
