-- uses: parsed_lines
SELECT market, chart_date, count(*) AS accepted_lines,
    count(*) FILTER (delivered_at::DATE - chart_date > 1) AS late_lines,
    count(*) FILTER (kept) AS entries,
    count(*) FILTER (kept AND streams IS NULL) AS missing_streams,
    coalesce(sum(streams) FILTER (kept), 0) AS total_streams
FROM (
    SELECT *, row_id = min(row_id) OVER (PARTITION BY track_id, chart_date, market) AS kept
    FROM parsed_lines WHERE track_id IS NOT NULL
) GROUP BY ALL
