-- uses: first_entries, charts_clean
SELECT f.market, f.year, count(*) AS entries, count(*) - count(f.streams) AS missing_streams,
    median(f.streams) AS median_streams,
    count(c.streams) FILTER (f.streams IS NULL) AS filled_entries,
    100 * coalesce(sum(c.streams) FILTER (f.streams IS NULL), 0) / sum(c.streams) AS filled_percent
FROM first_entries f LEFT JOIN charts_clean c USING (row_id) GROUP BY ALL
