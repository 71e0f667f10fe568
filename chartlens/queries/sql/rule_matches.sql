-- uses: first_listings
SELECT track_id, priority, label, style = pattern AS is_exact,
    row_number() OVER (PARTITION BY track_id ORDER BY style <> pattern, priority) = 1 AS wins
FROM first_listings JOIN genre_rules ON contains(style, pattern)
