-- uses: typed_lines, charts_clean
SELECT row_id,
    CASE WHEN market IS NULL THEN 'other_region' WHEN chart_date IS NULL THEN 'bad_date'
        WHEN year NOT BETWEEN 2017 AND 2021 THEN 'outside_years'
        WHEN row_id <> first_id THEN 'duplicate' WHEN track_id IS NULL THEN 'no_track_id'
        ELSE 'no_streams' END AS reason,
    CASE WHEN reason = 'duplicate' THEN first_id END AS kept_row_id
FROM (
    SELECT *, min(row_id) OVER (PARTITION BY track_id, chart_date, market) AS first_id
    FROM typed_lines LEFT JOIN markets USING (region)
) ANTI JOIN charts_clean USING (row_id)
