-- uses: live_track_genres, historical_genre_share
WITH shares AS (
    SELECT weight_tenths, slot_start, genre,
        sum(CASE WHEN feed = 'listener' THEN weight_tenths ELSE 10 END) AS total,
        100 * total / sum(total) OVER (PARTITION BY weight_tenths, slot_start) AS live_share
    FROM (SELECT *, unnest(range(5, 21)) AS weight_tenths FROM live_track_genres)
    GROUP BY weight_tenths, slot_start, genre
), per_slot AS (
    SELECT weight_tenths, slot_start, avg(abs(live_share - historical_share)) AS gap
    FROM shares JOIN historical_genre_share USING (genre)
    WHERE selection = 'DE+UK+BR' GROUP BY ALL
)
SELECT weight_tenths, count(gap) AS slots, avg(gap) AS mean_index, max(gap) AS max_index,
    avg(gap) - min(avg(gap)) OVER () AS excess_index
FROM range(5, 21) AS t(weight_tenths) LEFT JOIN per_slot USING (weight_tenths)
GROUP BY weight_tenths
