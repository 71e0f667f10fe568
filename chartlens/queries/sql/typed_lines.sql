SELECT * REPLACE (
    CASE WHEN isfinite(chart_rank) THEN least(greatest(chart_rank, 1), 200) END AS chart_rank,
    CASE WHEN isfinite(streams) THEN greatest(streams, 0) END AS streams
), year(chart_date) AS year
FROM (
    SELECT row_id, title, artist, url, chart, trend,
        delivered_at AT TIME ZONE 'UTC' AS delivered_at,
        nullif(regexp_extract(url, $TRACK_ID, 1), '') AS track_id,
        regexp_replace(region, $OUTER_SPACE, '', 'g') AS region,
        CASE WHEN regexp_full_match(chart_date, '\d{4}-\d\d-\d\d') AND chart_date >= '0001'
            THEN try_cast(chart_date AS DATE) END AS chart_date,
        CASE WHEN regexp_full_match(chart_rank, $NUMERAL)
            THEN try_cast(chart_rank AS DOUBLE) END AS chart_rank,
        CASE WHEN regexp_full_match(streams, $NUMERAL)
            THEN try_cast(streams AS DOUBLE) END AS streams
    FROM chart_entries
)
