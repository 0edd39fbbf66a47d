SELECT
    template,
    count(*) AS n_rows,
    count(DISTINCT recurrence_text) AS n_texts,
    row_number() OVER ranking::INTEGER AS template_no,
    sum(count(*)) OVER ranking / sum(count(*)) OVER () AS cumulative_share
FROM (${text_templates})
WHERE pattern_type = 'unknown'
GROUP BY template
WINDOW ranking AS (ORDER BY count(*) DESC, template)
