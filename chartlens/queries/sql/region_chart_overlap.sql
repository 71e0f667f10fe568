-- uses: typed_lines, analysed_years
WITH listed AS (
    SELECT year, region, track_id, count(*) OVER (PARTITION BY year, region) AS tracks
    FROM typed_lines JOIN analysed_years USING (year)
    WHERE region <> '' AND track_id IS NOT NULL
    GROUP BY year, region, track_id
)
SELECT year, a.region AS region_a, b.region AS region_b, a.tracks AS tracks_a, b.tracks AS tracks_b,
    count(*) AS shared_tracks, count(*) / (a.tracks + b.tracks - count(*)) AS overlap
FROM listed a JOIN listed b USING (year, track_id)
WHERE a.region < b.region
GROUP BY year, a.region, b.region, a.tracks, b.tracks
