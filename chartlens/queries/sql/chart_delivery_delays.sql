-- uses: parsed_lines
SELECT market, year, count(*) AS lines, 100 * avg((delay > 1)::INT) AS late_percent,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS settled_after_days,
    max(delay) AS longest_delay
FROM (SELECT *, delivered_at::DATE - chart_date AS delay FROM parsed_lines)
GROUP BY market, year
