-- uses: parsed_lines
SELECT track_id, chart_date, market, row_id, chart_rank, streams,
    min(year(delivered_at)) OVER entry AS first_delivery, year(delivered_at) AS kept_delivery
FROM parsed_lines
WHERE track_id IS NOT NULL
WINDOW entry AS (PARTITION BY track_id, chart_date, market)
QUALIFY row_id = min(row_id) OVER entry
