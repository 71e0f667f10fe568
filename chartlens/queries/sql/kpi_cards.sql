-- uses: genre_kpis, scored_entries, historical_genre_share
WITH cards AS (
    SELECT DISTINCT selection AS card, unnest(['FILTERED', 'GLOBAL']) AS scope,
        unnest([selection, 'DE+UK+BR']) AS selection
    FROM selections
), means AS (
    SELECT selection, avg(diversity) AS diversity, avg(growth) AS growth
    FROM (
        SELECT market, year, avg(shannon_diversity) AS diversity,
            avg(growth_momentum_index) AS growth
        FROM genre_kpis GROUP BY ALL
    ) JOIN selections USING (market)
    GROUP BY ALL
), rates AS (
    SELECT selection, 100 * avg((success_score >= 65)::INT) AS rate
    FROM scored_entries JOIN selections USING (market) GROUP BY ALL
)
SELECT card AS selection, scope, diversity, growth, coalesce(rate, 0) AS success_rate,
    genre AS top_genre
FROM cards
LEFT JOIN means USING (selection)
LEFT JOIN rates USING (selection)
LEFT JOIN (SELECT * FROM historical_genre_share WHERE place = 1) USING (selection)
