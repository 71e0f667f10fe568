-- uses: first_entries
SELECT row_id, track_id, chart_date, market, year, region, chart_rank,
    coalesce(streams, median_streams) AS streams, title, artist, url, chart, trend
FROM first_entries
WHERE track_id IS NOT NULL AND coalesce(streams, median_streams) > 0
