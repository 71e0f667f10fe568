-- uses: rule_matches, track_genre_dimension
SELECT priority, pattern, label, count(*) FILTER (is_exact) AS exact_wins,
    count(*) FILTER (wins AND NOT is_exact) AS substring_wins,
    count(*) FILTER (NOT wins) AS shadowed,
    count(*) FILTER (NOT wins AND genre_harmonized <> label) AS overruled
FROM genre_rules
LEFT JOIN rule_matches USING (priority, label)
LEFT JOIN track_genre_dimension USING (track_id)
GROUP BY ALL
