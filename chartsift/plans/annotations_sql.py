"""DuckDB reference queries for :mod:`chartsift.plans.annotations`."""

VALID_INSTANCE_SAVES = """
SELECT DISTINCT s.*, class_no
FROM instance_saves s
JOIN label_codes ON code_list = 'annotation' AND code_value = annotated_prediction
WHERE instance_id IS NOT NULL AND affirmed IN (0, 1)
"""

VALID_PATIENT_SAVES = """
SELECT DISTINCT s.*
FROM patient_saves s JOIN label_codes ON code_list = 'assessment' AND code_value = assessment
WHERE patient_id IS NOT NULL
"""

FIRST_ANNOTATIONS = f"""
SELECT * FROM ({VALID_INSTANCE_SAVES})
QUALIFY row_number() OVER (PARTITION BY instance_id ORDER BY saved_at, save_id) = 1
"""

LATEST_ANNOTATIONS = f"""
SELECT * FROM ({VALID_INSTANCE_SAVES})
QUALIFY row_number() OVER (PARTITION BY instance_id ORDER BY saved_at DESC, save_id DESC) = 1
"""

LATEST_ASSESSMENTS = f"""
SELECT * FROM ({VALID_PATIENT_SAVES})
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY saved_at DESC, save_id DESC) = 1
"""

SAVE_OUTCOMES = f"""
SELECT DISTINCT s.*,
    CASE WHEN instance_id IS NULL THEN 'no_instance'
         WHEN code_value IS NULL THEN 'bad_choice'
         WHEN coalesce(affirmed, -1) NOT IN (0, 1) THEN 'bad_affirmed'
         WHEN save_id IN (SELECT save_id FROM ({FIRST_ANNOTATIONS})) THEN 'stored'
         ELSE 'already_saved' END AS outcome
FROM instance_saves s
LEFT JOIN label_codes ON code_list = 'annotation' AND code_value = annotated_prediction
"""

PAIRED_ANNOTATIONS = f"""
SELECT i.save_id AS instance_save_id, p.save_id AS patient_save_id, instance_id,
    annotator, annotated_prediction, affirmed, annotator_comment,
    patient_id, assessment, assessed_origin, assessor_comment
FROM ({FIRST_ANNOTATIONS}) i FULL JOIN ({VALID_PATIENT_SAVES}) p USING (instance_id)
"""

VOTES = f"""
SELECT instance_id, annotator, class_no FROM ({VALID_INSTANCE_SAVES})
WHERE annotator IS NOT NULL
QUALIFY class_no IS NOT NULL AND row_number() OVER (
    PARTITION BY instance_id, annotator ORDER BY saved_at DESC, save_id DESC) = 1
"""

PAIRWISE_AGREEMENT = f"""
WITH pairs AS (
    SELECT a.annotator AS annotator_a, b.annotator AS annotator_b,
        a.class_no AS class_a, b.class_no AS class_b
    FROM ({VOTES}) a JOIN ({VOTES}) b USING (instance_id)
    WHERE a.annotator < b.annotator),
by_b AS (SELECT annotator_a, annotator_b, class_b AS class_a, count(*) AS n FROM pairs GROUP BY ALL)
SELECT annotator_a, annotator_b, count(*) AS n_shared,
    count(*) FILTER (WHERE class_a = class_b) AS n_agreed,
    (n_shared * n_agreed - sum(coalesce(n, 0)))
        / nullif(n_shared * n_shared - sum(coalesce(n, 0)), 0) AS kappa
FROM pairs LEFT JOIN by_b USING (annotator_a, annotator_b, class_a)
GROUP BY annotator_a, annotator_b
"""

_CONSENSUS_ITERATION = """
consensus_{now} AS MATERIALIZED (
    SELECT instance_id, class_no AS consensus_class
    FROM votes LEFT JOIN weights_{before} USING (annotator)
    GROUP BY instance_id, class_no
    QUALIFY row_number() OVER (PARTITION BY instance_id ORDER BY sum(weight) DESC, class_no) = 1),
weights_{now} AS MATERIALIZED (
    SELECT annotator,
        1000 * (count(*) FILTER (WHERE n_cast > 1 AND class_no = consensus_class) + 1)
            // (count(*) FILTER (WHERE n_cast > 1) + 2) AS weight
    FROM votes JOIN consensus_{now} USING (instance_id)
    GROUP BY annotator)"""

CONSENSUS = f"""
WITH votes AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY instance_id) AS n_cast FROM ({VOTES})),
weights_0 AS (SELECT DISTINCT annotator, 1 AS weight FROM votes),
{",".join(_CONSENSUS_ITERATION.format(before=i, now=i + 1) for i in range(10))}
SELECT instance_id, consensus_class, count(*) AS n_votes,
    count(*) FILTER (WHERE class_no = consensus_class) AS n_agreeing
FROM votes JOIN consensus_10 USING (instance_id)
GROUP BY instance_id, consensus_class
"""
