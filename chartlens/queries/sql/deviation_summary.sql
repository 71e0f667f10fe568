-- uses: genre_deviation
SELECT selection, slot_start, count(*) AS genres, avg(abs(deviation)) AS deviation_index,
    coalesce(arg_min(genre, place) FILTER (status = 'BOOMING'), 'Keines') AS top_booming,
    coalesce(max(deviation) FILTER (status = 'BOOMING'), 0) AS top_booming_deviation,
    coalesce(arg_min(genre, place) FILTER (status = 'DECLINING'), 'Keines') AS top_declining,
    coalesce(min(deviation) FILTER (status = 'DECLINING'), 0) AS top_declining_deviation
FROM genre_deviation GROUP BY ALL
