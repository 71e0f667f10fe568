SELECT * FROM (VALUES ('Germany', 'DE', 1), ('United Kingdom', 'UK', 2), ('Brazil', 'BR', 3))
    AS t(region, market, line_up)
