SELECT priority, label, unnest(keywords) AS word FROM genre_keywords
