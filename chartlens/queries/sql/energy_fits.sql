-- uses: scored_entries
SELECT market, count(*) AS pairs, min(x) AS low, max(x) AS high,
    CASE WHEN pairs >= 3 AND low < high THEN regr_slope(y, x) END AS slope,
    avg(y) - slope * avg(x) AS intercept,
    CASE WHEN slope IS NOT NULL AND min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM (SELECT market, danceability AS x, energy AS y FROM scored_entries)
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY market
