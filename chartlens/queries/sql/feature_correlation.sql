-- uses: feature_values, selections
WITH cells AS (
    SELECT *, unnest((SELECT features FROM feature_names)) AS feature_b
    FROM (SELECT *, unnest((SELECT features FROM feature_names)) AS feature_a FROM selections)
), measured AS (
    SELECT a.market, a.feature AS feature_a, b.feature AS feature_b, a.x, b.x AS y
    FROM feature_values a JOIN feature_values b USING (row_id)
    WHERE a.x IS NOT NULL AND b.x IS NOT NULL
)
SELECT selection, feature_a, feature_b, count(x) AS pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM cells LEFT JOIN measured USING (market, feature_a, feature_b) GROUP BY ALL
