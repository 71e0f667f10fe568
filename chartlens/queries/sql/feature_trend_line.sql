-- uses: energy_fits
SELECT market, point_no, low + (high - low) * point_no / 49 AS danceability,
    slope * danceability + intercept AS fitted_energy
FROM (SELECT *, unnest(range(50)) AS point_no FROM energy_fits WHERE slope IS NOT NULL)
