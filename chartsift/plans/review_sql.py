"""DuckDB SQL equivalents of the queries in :mod:`chartsift.plans.review`."""

from chartsift.plans.annotations_sql import VALID_INSTANCE_SAVES, VALID_PATIENT_SAVES

_TERM_PREDICATE = (
    "norm_term IN ('velmoran', 'velmora', 'tessuvan', 'druvamese', 'outer islander')"
)
_CATEGORY_PREDICATE = "category1 IN ('Eastreach', 'Northreach')"
_PREDICTION_PREDICATE = "prediction IN ('Patient', 'Patient was born/from')"
_SCORE_PREDICATE = "probability BETWEEN 0.5 AND 0.99"
_IN_CAMPAIGN = f"{_TERM_PREDICATE} AND {_CATEGORY_PREDICATE} AND {_PREDICTION_PREDICATE} AND {_SCORE_PREDICATE}"
_IS_REVIEWED = f"instance_id IN (SELECT instance_id FROM ({VALID_INSTANCE_SAVES}))"

EVIDENCE_COUNTS = """
SELECT patient_id, category1, prediction, count(*) AS ct FROM mentions GROUP BY ALL
"""

CATEGORY_PIVOT = """
SELECT patient_id, prediction,
    count(*) FILTER (WHERE category1 = 'Broad') AS n_broad,
    count(*) FILTER (WHERE category1 = 'Islander') AS n_islander,
    count(*) FILTER (WHERE category1 = 'Mainland') AS n_mainland,
    count(*) FILTER (WHERE category1 = 'Eastreach') AS n_eastreach,
    count(*) FILTER (WHERE category1 = 'Southreach') AS n_southreach,
    count(*) FILTER (WHERE category1 = 'Northreach') AS n_northreach,
    count(*) - n_broad - n_islander - n_mainland - n_eastreach - n_southreach - n_northreach
        AS n_unlisted
FROM mentions GROUP BY patient_id, prediction
"""

INSTANCE_SHEET = rf"""
SELECT * EXCLUDE (snippet),
    '<pre>' || regexp_replace(regexp_replace(
        replace(replace(replace(snippet, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
        '\[(term|TERM)\]', '<span class=''highlight''>', 'g'),
        '\[/(term|TERM)\]', '</span>', 'g') || '</pre>' AS snippet_html,
    if({_IS_REVIEWED}, 'Reviewed', 'Unreviewed') AS status
FROM mentions WHERE {_IN_CAMPAIGN}
"""

SUMMARY_CARDS = """
SELECT DISTINCT patient_id, concat_ws(chr(10),
    'Patient ID: ' || patient_id,
    'Current Address: ' || location_city || ' , ' || location_state || ' , ' || location_country,
    'Birthplace: ' || birth_city || ' , ' || birth_state,
    'Patient Name: ' || patient_name,
    'Father Name: ' || father_name,
    'Mother''s Maiden Name: ' || mother_maiden_name,
    'Most Recent Facility: ' || institution_name || ' : ' || facility_city || ' , '
        || facility_state) AS summary_card
FROM (SELECT coalesce(COLUMNS(*), 'NA') FROM patients)
"""

PATIENT_SHEET = f"""
WITH cards AS (
    SELECT patient_id,
        string_agg(summary_card, chr(10) || chr(10) ORDER BY summary_card) AS summary_card
    FROM ({SUMMARY_CARDS}) GROUP BY patient_id),
counts AS (
    SELECT patient_id,
        list(struct_pack(prediction, category1, ct)
             ORDER BY prediction NULLS FIRST, category1 NULLS FIRST) AS entries
    FROM ({EVIDENCE_COUNTS}) GROUP BY patient_id)
SELECT patient_id, summary_card, coalesce(entries, []) AS evidence,
    strc_broad, strc_northreach, strc_eastreach, strc_islander, strc_other,
    if(patient_id IN (SELECT patient_id FROM ({VALID_PATIENT_SAVES})), 'Reviewed', 'Unreviewed')
        AS status
FROM cards LEFT JOIN counts USING (patient_id) LEFT JOIN structured_origins USING (patient_id)
"""

SNIPPET_PAGES = """
WITH placed AS (
    SELECT patient_id, category1, prediction, coalesce(snippet, 'NA') AS shown,
        row_number() OVER (same ORDER BY instance_id, coalesce(snippet, 'NA')) AS place,
        count(*) OVER same AS total_snippets
    FROM mentions
    WHERE patient_id IS NOT NULL AND category1 IS NOT NULL AND prediction IS NOT NULL
    WINDOW same AS (PARTITION BY patient_id, category1, prediction))
SELECT patient_id, category1, prediction, (place + 9) // 10 AS page_no,
    (total_snippets + 9) // 10 AS total_pages, total_snippets,
    string_agg(shown, '<hr>' ORDER BY place) AS page_text
FROM placed GROUP BY ALL
"""

FACET_CHOICES = f"""
SELECT facet, facet_value, count(*) AS n_rows, coalesce(listed, false) AS is_selected
FROM (
    SELECT 'norm_term' AS facet, norm_term AS facet_value, {_TERM_PREDICATE} AS listed
    FROM mentions WHERE {_CATEGORY_PREDICATE} AND {_PREDICTION_PREDICATE} AND {_SCORE_PREDICATE}
    UNION ALL SELECT 'category1', category1, {_CATEGORY_PREDICATE}
    FROM mentions WHERE {_TERM_PREDICATE} AND {_PREDICTION_PREDICATE} AND {_SCORE_PREDICATE}
    UNION ALL SELECT 'prediction', prediction, {_PREDICTION_PREDICATE}
    FROM mentions WHERE {_TERM_PREDICATE} AND {_CATEGORY_PREDICATE} AND {_SCORE_PREDICATE})
GROUP BY ALL
"""

PROBABILITY_BOUNDS = f"""
SELECT count(*) AS n_rows,
    min(probability) FILTER (WHERE NOT isnan(probability)) AS min_probability,
    max(probability) FILTER (WHERE NOT isnan(probability)) AS max_probability
FROM mentions WHERE {_TERM_PREDICATE} AND {_CATEGORY_PREDICATE} AND {_PREDICTION_PREDICATE}
"""

PROBABILITY_RANGES = """
SELECT norm_term, category1, prediction, count(*) AS n_rows,
    min(probability) FILTER (WHERE NOT isnan(probability)) AS min_probability,
    max(probability) FILTER (WHERE NOT isnan(probability)) AS max_probability
FROM mentions
GROUP BY CUBE (norm_term, category1, prediction)
HAVING count(*) > 0
    AND (grouping(norm_term) = 1 OR count(norm_term) > 0)
    AND (grouping(category1) = 1 OR count(category1) > 0)
    AND (grouping(prediction) = 1 OR count(prediction) > 0)
"""

FILTERED_PATIENTS = f"""
SELECT patient_id, count(DISTINCT instance_id) AS n_instances,
    max(probability) AS best_probability,
    first(instance_id ORDER BY probability DESC, instance_id) AS best_instance_id
FROM mentions WHERE {_IN_CAMPAIGN} AND patient_id IS NOT NULL
GROUP BY patient_id
"""

PAGED_EVIDENCE = f"""
SELECT patient_id, category1, prediction,
    row_number() OVER (evidence ORDER BY instance_id, snippet, in_filter DESC) AS snippet_no,
    (snippet_no + 9) // 10 AS page_no,
    (count(*) OVER evidence + 9) // 10 AS total_pages,
    instance_id, snippet, in_filter
FROM (
    SELECT * REPLACE (coalesce(snippet, 'NA') AS snippet), ({_IN_CAMPAIGN}) IS TRUE AS in_filter
    FROM mentions
    WHERE category1 IS NOT NULL AND prediction IS NOT NULL
        AND patient_id IN (SELECT patient_id FROM ({FILTERED_PATIENTS})))
WINDOW evidence AS (PARTITION BY patient_id, category1, prediction)
"""

REVIEW_QUEUE = """
SELECT patient_id, instance_id,
    row_number() OVER queue AS queue_position,
    row_number() OVER (PARTITION BY patient_id ORDER BY instance_id) AS patient_position,
    lag(instance_id) OVER queue AS previous_instance_id,
    lead(instance_id) OVER queue AS next_instance_id
FROM (SELECT DISTINCT patient_id, instance_id FROM mentions WHERE probability BETWEEN 0 AND 1)
WINDOW queue AS (ORDER BY patient_id NULLS LAST, instance_id)
"""

STRATIFIED_SAMPLE = f"""
SELECT *,
    row_number() OVER (stratum ORDER BY md5(instance_id || '|1234'), instance_id)::INT AS draw_no,
    count(*) OVER stratum AS stratum_size
FROM (SELECT DISTINCT category1, prediction, instance_id FROM mentions WHERE NOT {_IS_REVIEWED})
WINDOW stratum AS (PARTITION BY category1, prediction)
QUALIFY draw_no <= 20
"""

LEAST_CONFIDENT = f"""
SELECT *,
    row_number() OVER (PARTITION BY prediction ORDER BY probability, instance_id)::INT AS rank_no
FROM (SELECT prediction, instance_id, min(probability) AS probability FROM mentions
      WHERE prediction IS NOT NULL AND probability BETWEEN 0 AND 1 AND NOT {_IS_REVIEWED}
      GROUP BY prediction, instance_id)
QUALIFY rank_no <= 50
"""

PROBABILITY_HISTOGRAM = """
WITH scores AS (SELECT probability FROM mentions WHERE isfinite(probability)),
bins AS (
    SELECT bin_no::INT AS bin_no, lo + (bin_no - 1) * (hi - lo) / 30 AS lower_edge,
        if(bin_no = 30, hi, lo + bin_no * (hi - lo) / 30) AS upper_edge
    FROM (SELECT min(probability) AS lo, max(probability) AS hi, unnest(range(1, 31)) AS bin_no
          FROM scores)
    WHERE lo IS NOT NULL)
SELECT bins.*, count(probability) AS n_rows
FROM bins LEFT JOIN scores ON (probability > lower_edge OR bin_no = 1) AND probability <= upper_edge
GROUP BY ALL
"""

ROW_VALIDATION_RESULTS = """
SELECT *,
    CASE WHEN patient_id IS NULL OR patient_id NOT IN (SELECT patient_id FROM patients)
             THEN 'no_patient'
         WHEN prediction IS NULL OR prediction NOT IN (
             SELECT code_value FROM label_codes WHERE code_list = 'class') THEN 'bad_prediction'
         WHEN probability IS NULL OR probability NOT BETWEEN 0 AND 1 THEN 'bad_probability'
         WHEN snippet LIKE '%[TERM]%[/TERM]%' OR snippet LIKE '%[term]%[/term]%' THEN 'ok'
         ELSE 'no_marker' END AS verdict
FROM (SELECT *, count(*) AS n_copies FROM mentions GROUP BY ALL)
"""

RECATEGORIZED_MENTIONS = """
WITH old AS (
    SELECT * EXCLUDE (category1), list_sort(list_distinct(list(category1))) AS old_set
    FROM mentions GROUP BY ALL),
new AS (
    SELECT norm_term, list_sort(list_distinct(list(category1))) AS new_set
    FROM term_categories WHERE category1 IS NOT NULL GROUP BY norm_term)
SELECT instance_id, patient_id, norm_term, unnest(coalesce(new_set, [NULL])) AS category1,
    prediction, probability, snippet, old_set != coalesce(new_set, []) AS changed
FROM old LEFT JOIN new USING (norm_term)
"""
