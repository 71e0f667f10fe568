-- uses: parsed_lines
SELECT *, median(streams) OVER (PARTITION BY market, year) AS median_streams
FROM (
    SELECT * FROM parsed_lines
    QUALIFY row_number() OVER (PARTITION BY track_id, chart_date, market ORDER BY row_id) = 1
)
