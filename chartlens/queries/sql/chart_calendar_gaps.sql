-- uses: charts_clean
SELECT market, min(chart_date) AS gap_start, max(chart_date) AS gap_end, count(*) AS missing_days
FROM (
    SELECT *, chart_date - (row_number() OVER (PARTITION BY market ORDER BY chart_date))::INT AS gap
    FROM (SELECT market, DATE '2017-01-01' + unnest(range(1826))::INT AS chart_date FROM markets)
    ANTI JOIN charts_clean USING (market, chart_date)
) GROUP BY market, gap
