-- uses: energy_fits
SELECT market, coalesce(pairs, 0) AS pairs, slope, intercept, r_squared
FROM (SELECT DISTINCT market FROM scored_entries) LEFT JOIN energy_fits USING (market)
