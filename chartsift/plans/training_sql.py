"""DuckDB SQL equivalents of the queries in :mod:`chartsift.plans.training`."""

EXAMPLE_LABELS = r"""
SELECT example_id, example_set, c.class_no AS label,
    (SELECT min(n.code_value) FROM label_codes n
     WHERE n.code_list = 'class' AND n.class_no = c.class_no) AS class_name,
    CASE WHEN regexp_full_match(coalesce(example_text, ''), '[ \t-\r]*') THEN 'no_text'
         WHEN c.class_no IS NULL THEN 'unknown_label' ELSE 'usable' END AS status
FROM adjudications
LEFT JOIN label_codes c ON code_list = 'adjudication' AND code_value = adjudication
"""

EXAMPLE_SPLIT = f"""
SELECT example_id, label,
    CASE WHEN place <= 3 * n // 5 THEN 'train'
         WHEN place <= 3 * n // 5 + (n - 3 * n // 5) // 2 THEN 'valid' ELSE 'test' END AS split_name
FROM (SELECT *, row_number() OVER (ORDER BY md5(example_id || '|1234'), example_id) AS place,
          count(*) OVER () AS n
      FROM ({EXAMPLE_LABELS}) WHERE status = 'usable' AND example_set = 'develop')
"""

MODEL_INPUTS = r"""
SELECT example_id, len(tokens)::INT AS n_tokens,
    coalesce(array_to_string(tokens[:256], ' '), '') AS model_text,
    n_tokens > 256 AS truncated, model_text LIKE '%[TERM]%[/TERM]%' AS term_kept
FROM (SELECT example_id, regexp_extract_all(
          regexp_replace(example_text, '\[/?TERM\]', ' \0 ', 'g'), '[^ \t-\r]+') AS tokens
      FROM adjudications WHERE example_text IS NOT NULL)
"""
