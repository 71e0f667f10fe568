-- uses: scored_entries, analysed_years
WITH cells AS (
    SELECT market, year, genre, sum(streams) AS streams_total,
        round_even(sum(streams) / sum(sum(streams)) OVER w * 100 * 100, 0) / 100 AS share,
        count(*) / sum(count(*)) OVER w AS p,
        count_if(success_score >= 65) / count(*) * 100 AS rate
    FROM scored_entries
    GROUP BY market, year, genre
    WINDOW w AS (PARTITION BY market, year)
), grown AS (
    SELECT cells.*, coalesce(cells.streams_total / base.streams_total * 100, 100) AS growth
    FROM cells
    LEFT JOIN (SELECT * FROM cells WHERE year = (SELECT min(year) FROM analysed_years)) base
        USING (market, genre)
)
SELECT market, year, genre, genre AS genre_harmonized, streams_total,
    share AS market_share_percent, growth AS index_growth,
    round(-sum(p * ln(p + 1e-12)) OVER (PARTITION BY market, year), 3) + 0 AS shannon_diversity,
    round_even(rate * 100, 0) / 100 AS success_rate_percent,
    round_even((0.4 * share + 0.3 * rate + 0.3 * (least(growth, 200) / 200 * 100)) * 100, 0) / 100
        AS market_potential_score,
    round_even(growth * 100, 0) / 100 AS growth_momentum_index
FROM grown
