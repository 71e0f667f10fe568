-- uses: charts_clean
WITH weekly AS (
    SELECT track_id, market, date_trunc('week', chart_date)::DATE AS week_start,
        count(*) AS chart_days, sum(streams) AS streams
    FROM charts_clean GROUP BY ALL
)
SELECT w.*, p.streams AS previous_streams,
    coalesce(100 * w.streams / p.streams, 100) AS growth_index,
    row_number() OVER (
        PARTITION BY w.market, w.week_start ORDER BY w.streams DESC, w.track_id) AS place
FROM weekly w
LEFT JOIN weekly p
    ON p.track_id = w.track_id AND p.market = w.market AND p.week_start = w.week_start - 7
