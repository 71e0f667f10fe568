-- uses: scored_entries
SELECT * FROM scored_entries QUALIFY dense_rank() OVER (ORDER BY year DESC) <= 2
