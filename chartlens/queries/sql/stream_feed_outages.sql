WITH failed AS (
    SELECT *, epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER (
        PARTITION BY feed, market ORDER BY fetched_at)) > 900000000 AS after_pause
    FROM (SELECT DISTINCT * FROM feed_responses WHERE http_status IS DISTINCT FROM 200)
)
SELECT feed, market, min(fetched_at) AS first_failure, max(fetched_at) AS last_failure,
    count(*) AS failures, count(*) FILTER (http_status = 429) AS rate_limited,
    count(*) FILTER (http_status IS NULL) AS no_answer
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY feed, market ORDER BY fetched_at)
        AS spell
    FROM failed
) GROUP BY feed, market, spell
