-- uses: feature_values
SELECT market, year, genre, feature, count(x) AS entries, avg(x) AS mean_value,
    sum(x * streams) / sum(streams) FILTER (x IS NOT NULL) AS weighted_mean,
    min(x) AS min_value, max(x) AS max_value
FROM feature_values GROUP BY ALL
