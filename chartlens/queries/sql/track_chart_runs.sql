-- uses: charts_clean
SELECT track_id, market, min(chart_date) AS run_start, max(chart_date) AS run_end, run_no,
    count(*) AS run_days, min(chart_rank) AS best_rank,
    first(chart_date ORDER BY chart_rank, chart_date) FILTER (chart_rank IS NOT NULL) AS peak_date,
    sum(streams) AS total_streams
FROM (
    SELECT *, count(*) FILTER (previous_day IS DISTINCT FROM chart_date - 1) OVER (
        PARTITION BY track_id, market ORDER BY chart_date) AS run_no
    FROM (
        SELECT *, lag(chart_date) OVER (PARTITION BY track_id, market ORDER BY chart_date)
            AS previous_day
        FROM charts_clean
    )
) GROUP BY ALL
