-- uses: track_genre_dimension, hint_words
WITH texts AS (
    SELECT genre_harmonized AS true_genre,
        lower(replace(concat(title, ' ', artist), $DOTTED_I)) AS words
    FROM first_listings JOIN track_genre_dimension USING (track_id)
), guesses AS (
    SELECT true_genre,
        (SELECT arg_min(label, priority) FROM hint_words WHERE contains(words, word)) AS by_word,
        (SELECT arg_min(label, priority) FROM genre_rules WHERE contains(words, lower(pattern)))
            AS by_rule
    FROM texts
)
SELECT *, count(*) AS tracks,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY method, true_genre) AS track_percent
FROM (
    SELECT unnest(['keywords', 'rules_first']) AS method, true_genre,
        unnest([coalesce(by_word, 'Other'), coalesce(by_rule, by_word, 'Other')]) AS guessed_genre
    FROM guesses
) GROUP BY method, true_genre, guessed_genre
