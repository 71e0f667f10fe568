WITH early AS (SELECT * FROM chart_entries WHERE delivered_at < '2022-01-01 00:00:00+00'),
derived AS (
    WITH chart_entries AS (SELECT * FROM early), genre_rules AS (SELECT * FROM genre_rule_drafts)
    SELECT * FROM ($summary_values)
), compared AS (
    SELECT mart, item, count(s.name) > 0 AS is_stored, count(d.name) > 0 AS is_derived,
        string_agg(name, '|' ORDER BY name) FILTER (
            s.text IS DISTINCT FROM d.text AND NOT coalesce(
                abs(s.number - d.number) <= 1e-9 * greatest(abs(s.number), abs(d.number)), false)
        ) AS differing
    FROM ($summary_values) s FULL JOIN derived d USING (mart, item, name)
    GROUP BY mart, item
)
SELECT mart, item,
    CASE WHEN NOT is_derived THEN 'stored_only' WHEN NOT is_stored THEN 'derived_only'
        WHEN differing IS NULL THEN 'agrees' ELSE 'differs' END AS finding,
    CASE WHEN finding = 'differs' THEN differing END AS differing_columns
FROM compared
