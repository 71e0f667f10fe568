-- uses: year_2021 as analysed_years, kpi_validation
SELECT *, 0 AS outputs_written FROM kpi_validation
