-- uses: scored_entries, selections
SELECT selection, count(success_score) AS entries, min(success_score) AS min_score,
    avg(success_score) AS mean_score, median(success_score) AS median_score,
    max(success_score) AS max_score
FROM selections LEFT JOIN scored_entries USING (market) GROUP BY ALL
