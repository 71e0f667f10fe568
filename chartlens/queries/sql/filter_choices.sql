-- uses: selections
SELECT selection, unnest(['ALL', year::VARCHAR]) AS year_filter, market, year
FROM (SELECT *, unnest(range(2017, 2022)) AS year FROM selections)
