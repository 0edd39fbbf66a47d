SELECT recurrence_text, count(*) AS approx_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM recurrence_texts
WHERE recurrence_text IS NOT NULL
GROUP BY recurrence_text
QUALIFY approx_rows * 200 >= total_rows
