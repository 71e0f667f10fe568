-- uses: parsed_lines
SELECT track_id, chart_date, market, count(*) AS copies, min(row_id) AS kept_row_id,
    first(streams ORDER BY row_id) AS kept_streams, min(streams) AS min_streams,
    max(streams) AS max_streams, min(chart_rank) AS best_rank,
    coalesce(coalesce(kept_streams, 0) = 0 AND max_streams > 0, false) AS count_lost
FROM parsed_lines
WHERE track_id IS NOT NULL
GROUP BY track_id, chart_date, market
HAVING count(DISTINCT [streams, chart_rank]) > 1
