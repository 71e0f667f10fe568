-- uses: all_markets as markets, years_from_2018 as analysed_years, genre_kpis
SELECT * FROM genre_kpis
