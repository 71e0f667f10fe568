-- uses: scored_entries
SELECT market, year, term, avg(earned) AS mean_points,
    count(*) FILTER (given IS NULL) AS missing_inputs,
    count(*) FILTER (success_score >= 65) AS successes,
    count(*) FILTER (success_score >= 65 AND success_score - earned < 65) AS successes_lost
FROM (
    SELECT market, year, success_score, unnest(points) AS earned,
        unnest(['rank', 'streams', 'danceability', 'energy', 'followers', 'top10']) AS term,
        unnest([chart_rank, streams, danceability, energy, artist_followers, top10_dummy]) AS given
    FROM scored_entries
) GROUP BY ALL
