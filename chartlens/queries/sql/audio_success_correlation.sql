-- uses: feature_values
SELECT market, feature, count(x) AS entries,
    CASE WHEN min(x) < max(x) AND count(DISTINCT success_score) FILTER (x IS NOT NULL) > 1
        THEN corr(x, success_score) END AS score_correlation,
    CASE WHEN min(x) < max(x) AND count(DISTINCT streams) FILTER (x IS NOT NULL) > 1
        THEN corr(x, ln(1 + streams)) END AS streams_correlation,
    avg(x) FILTER (success_score >= 65) AS hit_mean, avg(x) FILTER (success_score < 65) AS rest_mean
FROM feature_values GROUP BY ALL
