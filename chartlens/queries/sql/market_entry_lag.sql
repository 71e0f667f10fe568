-- uses: scored_entries
WITH debuts AS (
    SELECT track_id, market, genre, min(chart_date) AS debut FROM scored_entries GROUP BY ALL
)
SELECT a.market AS from_market, b.market AS to_market, genre, count(*) AS shared_tracks,
    count(*) FILTER (b.debut > a.debut) AS led_tracks,
    count(*) FILTER (b.debut = a.debut) AS same_day_tracks,
    avg(b.debut - a.debut) AS mean_lag, median((b.debut - a.debut)::DOUBLE) AS median_lag
FROM debuts a JOIN debuts b USING (track_id, genre)
WHERE a.market <> b.market GROUP BY ALL
