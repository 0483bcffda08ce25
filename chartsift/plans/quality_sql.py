"""DuckDB SQL equivalents of the queries in :mod:`chartsift.plans.quality`."""

from chartsift.plans.annotations_sql import LATEST_ANNOTATIONS, LATEST_ASSESSMENTS

REVIEWED_CASES = f"""
SELECT a.class_no AS true_class, c.class_no AS predicted_class
FROM (SELECT DISTINCT instance_id, prediction FROM mentions)
JOIN ({LATEST_ANNOTATIONS}) a USING (instance_id)
JOIN label_codes c ON code_list = 'class' AND code_value = prediction
WHERE a.class_no IS NOT NULL AND c.class_no IS NOT NULL
"""

CLASSIFICATION_REPORT = f"""
WITH counts AS (
    SELECT class_no,
        count(*) FILTER (WHERE true_class = class_no) AS support,
        count(*) FILTER (WHERE predicted_class = class_no) AS n_predicted,
        count(*) FILTER (WHERE true_class = predicted_class) AS n_right
    FROM (SELECT *, unnest(list_distinct([true_class, predicted_class])) AS class_no
          FROM ({REVIEWED_CASES}))
    GROUP BY class_no),
scores AS (
    SELECT *, if(n_predicted = 0, 0, n_right / n_predicted) AS p,
        if(support = 0, 0, n_right / support) AS r, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
    FROM counts)
SELECT class_no::VARCHAR AS row_name, p AS precision_score, r AS recall_score, f AS f1_score,
    support
FROM scores
UNION ALL SELECT 'accuracy', NULL, NULL, sum(n_right) / sum(support), sum(support)::BIGINT
FROM scores HAVING count(*) > 0
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM scores HAVING count(*) > 0
UNION ALL SELECT 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
    sum(f * support) / sum(support), sum(support)::BIGINT
FROM scores HAVING count(*) > 0
"""

CONFUSION_MATRIX = f"""
WITH counts AS (SELECT *, count(*) AS n FROM ({REVIEWED_CASES}) GROUP BY ALL),
cells AS (
    SELECT true_class, predicted_class, coalesce(n, 0) AS n_cases
    FROM (SELECT (cell // 8)::INT AS true_class, (cell % 8)::INT AS predicted_class
          FROM range(64) grid(cell))
    LEFT JOIN counts USING (true_class, predicted_class))
SELECT *, n_cases / greatest(sum(n_cases) OVER (PARTITION BY true_class), 1) AS share_of_true
FROM cells
"""

TERM_PRECISION = f"""
SELECT norm_term, prediction, count(DISTINCT instance_id) AS n_instances,
    count(DISTINCT save_id) AS n_reviewed,
    count(DISTINCT save_id) FILTER (WHERE affirmed = 1) AS n_affirmed,
    n_reviewed / n_instances AS coverage, n_affirmed / nullif(n_reviewed, 0) AS precision_score
FROM mentions LEFT JOIN ({LATEST_ANNOTATIONS}) USING (instance_id)
GROUP BY norm_term, prediction
"""

THRESHOLD_SWEEP = f"""
WITH judged AS (SELECT patient_id, assessment FROM ({LATEST_ASSESSMENTS})),
selected AS (
    SELECT DISTINCT cutoff::INT AS cutoff_percent, patient_id
    FROM range(0, 101, 5) cutoffs(cutoff)
    LEFT JOIN mentions ON prediction = 'Patient' AND probability BETWEEN cutoff / 100 AND 1)
SELECT cutoff_percent, count(patient_id) AS n_selected,
    count(*) FILTER (WHERE assessment = 'Documented') AS n_true,
    count(*) FILTER (WHERE assessment != 'Documented') AS n_false,
    any_value(n_documented) - n_true AS n_missed,
    n_true / greatest(n_true + n_false, 1) AS precision_score,
    n_true / greatest(n_true + n_missed, 1) AS recall_score
FROM (SELECT *, (SELECT count(*) FROM judged WHERE assessment = 'Documented') AS n_documented
      FROM selected)
LEFT JOIN judged USING (patient_id)
GROUP BY cutoff_percent
"""

EXCLUSION_CANDIDATES = r"""
SELECT norm_term,
    lower(regexp_extract(
        ltrim(string_split_regex(snippet, '\[/TERM\]|\[/term\]')[2], ' '), '^[A-Za-z]+'))
        AS next_word,
    count(DISTINCT instance_id) AS n_instances,
    count(DISTINCT instance_id) FILTER (WHERE prediction = 'Other') AS n_other,
    count(DISTINCT patient_id) AS n_patients,
    n_other / n_instances AS other_share
FROM mentions WHERE norm_term IS NOT NULL AND next_word != ''
GROUP BY norm_term, next_word
HAVING n_instances >= 3 AND other_share > 0.5
"""
