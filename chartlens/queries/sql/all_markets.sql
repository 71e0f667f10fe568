SELECT region, market FROM market_codes
