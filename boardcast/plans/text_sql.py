"""DuckDB reference queries for the exact results in :mod:`boardcast.plans.text`."""

# Shared WITH clause that defines the per-task term counts and the vocabulary.
TERM_COUNTS_CTE = r"""
WITH task_texts AS (
    SELECT task_id, lower(coalesce(title, '') || ' ' || coalesce(description, '')) AS lowered
    FROM tasks WHERE due_date IS NOT NULL
), term_counts AS (
    SELECT task_id, term, count(*) AS term_count
    FROM (SELECT task_id, unnest(regexp_extract_all(lowered, '[\pL\pN_]{2,}')) AS term
          FROM task_texts)
    GROUP BY ALL
), vocabulary AS (
    SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index, total_count,
        doc_count, ln((1 + (SELECT count(*) FROM task_texts)) / (1 + doc_count)) + 1 AS idf
    FROM (SELECT term, sum(term_count)::BIGINT AS total_count, count(*) AS doc_count
          FROM term_counts GROUP BY term ORDER BY total_count DESC, term LIMIT 4000)
)"""

TEXT_VOCABULARY = f"{TERM_COUNTS_CTE} SELECT * FROM vocabulary"

TASK_TEXT_TFIDF = f"""{TERM_COUNTS_CTE}
SELECT task_id, term, term_count,
    term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY task_id)) AS weight
FROM term_counts JOIN vocabulary USING (term)
"""
