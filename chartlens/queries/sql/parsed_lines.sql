-- uses: typed_lines, markets, analysed_years
SELECT typed_lines.*, market
FROM typed_lines JOIN markets USING (region) JOIN analysed_years USING (year)
