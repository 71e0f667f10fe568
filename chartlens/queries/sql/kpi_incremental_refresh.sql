WITH early AS (SELECT * FROM chart_entries WHERE delivered_at < '2021-01-01 00:00:00+00'),
earlier AS (WITH chart_entries AS (SELECT * FROM early) SELECT * FROM ($genre_kpis)),
later AS ($genre_kpis)
SELECT market, year, genre, earlier.streams_total AS old_streams,
    later.streams_total AS new_streams, earlier.market_potential_score AS old_potential,
    later.market_potential_score AS new_potential,
    CASE WHEN earlier.streams_total IS NULL THEN 'inserted'
        WHEN later.streams_total IS NULL THEN 'deleted'
        WHEN earlier = later THEN 'unchanged'
        ELSE 'updated' END AS change_kind
FROM earlier FULL JOIN later USING (market, year, genre)
