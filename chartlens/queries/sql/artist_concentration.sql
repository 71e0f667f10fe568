-- uses: charts_clean
SELECT market, year, count(*) AS artists, count(*) FILTER (year = debut) AS new_artists,
    0 - sum(p * ln(p)) AS diversity,
    100 * sum(streams) FILTER (place <= 10) / sum(streams) AS top_ten_share
FROM (
    SELECT market, year, regexp_replace(split_part(artist, ',', 1), $OUTER_SPACE, '', 'g') AS act,
        sum(streams) AS streams, count(*) / sum(count(*)) OVER (PARTITION BY market, year) AS p,
        row_number() OVER (PARTITION BY market, year ORDER BY sum(streams) DESC) AS place,
        min(year) OVER (PARTITION BY market, act) AS debut
    FROM charts_clean WHERE act <> '' GROUP BY market, year, act
) GROUP BY ALL
