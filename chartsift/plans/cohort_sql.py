"""DuckDB SQL equivalents of the queries in :mod:`chartsift.plans.cohort`."""

from chartsift.plans.annotations_sql import LATEST_ASSESSMENTS

ISLAND_EVIDENCE = """
SELECT * FROM mentions
WHERE patient_id IS NOT NULL AND prediction = 'Patient'
    AND category1 IN ('Islander', 'Eastreach', 'Southreach', 'Northreach')
"""

ISLANDERS_BY_FORM = """
SELECT patient_id FROM structured_origins
WHERE strc_islander > 0 OR strc_eastreach > 0 OR strc_northreach > 0
"""

FORM_AGREEMENT = """
WITH forms AS (
    SELECT patient_id, unnest(['Broad', 'Northreach', 'Eastreach', 'Islander']) AS category1,
        coalesce(unnest([strc_broad, strc_northreach, strc_eastreach, strc_islander]), 0) > 0
            AS by_form
    FROM structured_origins),
verdicts AS (
    SELECT *, EXISTS (
        SELECT 1 FROM mentions m
        WHERE m.patient_id = f.patient_id AND m.category1 = f.category1 AND prediction = 'Patient'
    ) AS by_text
    FROM forms f),
counts AS (
    SELECT category1,
        count(*) FILTER (WHERE by_text AND by_form) AS n_both,
        count(*) FILTER (WHERE by_text AND NOT by_form) AS n_text_only,
        count(*) FILTER (WHERE by_form AND NOT by_text) AS n_form_only,
        count(*) FILTER (WHERE NOT by_text AND NOT by_form) AS n_neither,
        count(patient_id) AS n, n_both + n_text_only AS t, n_both + n_form_only AS f,
        t * f + (n - t) * (n - f) AS c
    FROM (SELECT unnest(['Broad', 'Northreach', 'Eastreach', 'Islander']) AS category1)
    LEFT JOIN verdicts USING (category1)
    GROUP BY category1)
SELECT * EXCLUDE (n, t, f, c), (n * (n_both + n_neither) - c) / nullif(n * n - c, 0) AS kappa
FROM counts
"""

NEWLY_IDENTIFIED = f"""
SELECT e.patient_id, count(DISTINCT instance_id) AS n_instances,
    string_agg(DISTINCT category1, ',' ORDER BY category1) AS categories,
    max(probability) FILTER (WHERE NOT isnan(probability)) AS best_probability,
    CASE WHEN s.patient_id IS NULL THEN 'no_record' WHEN strc_broad > 0 THEN 'broad'
         WHEN strc_other > 0 THEN 'other' ELSE 'blank' END AS form_state
FROM ({ISLAND_EVIDENCE}) e LEFT JOIN structured_origins s ON s.patient_id = e.patient_id
WHERE e.patient_id NOT IN ({ISLANDERS_BY_FORM})
GROUP BY ALL
"""

CONFLICTING_EVIDENCE = f"""
SELECT patient_id, category1,
    count(DISTINCT m.instance_id) FILTER (WHERE prediction = 'Patient') AS n_stated,
    count(DISTINCT m.instance_id) FILTER (WHERE prediction = 'Patient_negated') AS n_negated,
    assessment AS latest_assessment, saved_at AS assessed_at
FROM mentions m LEFT JOIN ({LATEST_ASSESSMENTS}) USING (patient_id)
WHERE patient_id IS NOT NULL AND category1 IS NOT NULL
GROUP BY ALL
HAVING n_stated > 0 AND n_negated > 0
"""

BIRTHPLACE_EVIDENCE = r"""
WITH born AS (
    SELECT DISTINCT patient_id, category1
    FROM patients JOIN term_categories ON norm_term = trim(regexp_replace(replace(
        lower(regexp_replace(birth_state, '[ \t-\r]+', ' ', 'g')), ',', ''), '[/-]', ' ', 'g'), ' ')
    WHERE category1 IS NOT NULL)
SELECT patient_id, category1, count(DISTINCT instance_id) AS n_instances,
    count(DISTINCT instance_id) FILTER (WHERE prediction = 'Patient was born/from') AS n_born,
    count(DISTINCT instance_id) FILTER (WHERE prediction = 'Patient') AS n_stated,
    n_born = 0 AND n_stated = 0 AS birthplace_only
FROM born LEFT JOIN mentions USING (patient_id, category1)
GROUP BY patient_id, category1
"""

FACILITY_ROLLUP = f"""
WITH found AS (
    SELECT *, patient_id IN (SELECT patient_id FROM ({ISLAND_EVIDENCE})) AS by_text,
        patient_id IN ({ISLANDERS_BY_FORM}) AS by_form
    FROM patients)
SELECT CASE grouping(facility_state, institution_name)
        WHEN 0 THEN 'facility' WHEN 1 THEN 'state' ELSE 'all' END AS geo_level,
    facility_state, institution_name, count(DISTINCT patient_id) AS n_patients,
    count(DISTINCT patient_id) FILTER (WHERE by_text) AS n_text,
    count(DISTINCT patient_id) FILTER (WHERE by_form) AS n_form,
    count(DISTINCT patient_id) FILTER (WHERE by_text OR by_form) AS n_either,
    n_either / n_patients AS prevalence
FROM found
GROUP BY ROLLUP (facility_state, institution_name)
HAVING count(*) > 0
"""

IDENTITY_GROUPS = """
WITH RECURSIVE records AS (
    SELECT patient_id, chart_id FROM notes WHERE patient_id != '0000000017'
    UNION SELECT patient_id, chart_id FROM note_ledger WHERE patient_id != '0000000017'),
reached(patient_id, other_id) AS (
    SELECT patient_id, patient_id FROM records
    UNION
    SELECT reached.patient_id, b.patient_id
    FROM reached JOIN records a ON a.patient_id = other_id JOIN records b USING (chart_id)),
members AS (SELECT patient_id, min(other_id) AS group_id FROM reached GROUP BY patient_id),
totals AS (
    SELECT group_id, count(DISTINCT patient_id) AS group_size,
        count(DISTINCT instance_id) AS group_instances
    FROM members LEFT JOIN mentions USING (patient_id) GROUP BY group_id)
SELECT * FROM members JOIN totals USING (group_id)
"""
