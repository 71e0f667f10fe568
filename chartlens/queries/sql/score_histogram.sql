-- uses: scored_entries
SELECT market, floor(success_score / 2.5)::INT + 1 AS bin_no, 2.5::DOUBLE * (bin_no - 1) AS bin_low,
    2.5::DOUBLE * bin_no AS bin_high, count(*) AS entries
FROM scored_entries GROUP BY market, bin_no
