SELECT selection, unnest(string_split(selection, '+')) AS market
FROM unnest(['DE', 'UK', 'BR', 'DE+UK', 'DE+BR', 'UK+BR', 'DE+UK+BR']) AS t(selection)
