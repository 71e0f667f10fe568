-- uses: high_potential_tracks, genre_kpis
WITH hits AS (
    SELECT * FROM high_potential_tracks WHERE success_score >= 65
    QUALIFY row_number() OVER (
        PARTITION BY track_id ORDER BY round(success_score, 9) DESC, market) = 1
), openings AS (
    SELECT track_id, unnest(['DE', 'UK', 'BR']) AS target_market, market AS source_market,
        success_score AS source_score, genre_harmonized AS genre
    FROM hits
)
SELECT o.*, market_potential_score AS target_potential, k.year AS potential_year
FROM openings o
ANTI JOIN charts_clean c ON c.track_id = o.track_id AND c.market = target_market
LEFT JOIN genre_kpis k ON k.market = target_market AND k.genre = o.genre
QUALIFY row_number() OVER (PARTITION BY o.track_id, target_market ORDER BY k.year DESC) = 1
