-- uses: genre_deviation, deviation_summary
SELECT slot_start, genre, historical_share, current_share, deviation, status, deviation_index
FROM genre_deviation JOIN deviation_summary USING (selection, slot_start)
WHERE selection = 'DE+UK+BR'
