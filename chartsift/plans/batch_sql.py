"""DuckDB reference queries for :mod:`chartsift.plans.batch`."""

PHRASE_WORDS = """
SELECT DISTINCT array_to_string(words, ' ') AS phrase, len(words) AS n_words, unnest(words) AS word
FROM (
    SELECT list_sort(list_distinct(
        [lower(word) FOR word IN regexp_extract_all(line_text, '[A-Za-z]+')])) AS words
    FROM keyword_lines)
"""

NOTE_WORDS = """
SELECT note_id, lower(unnest(words)) AS word, generate_subscripts(words, 1) AS place
FROM (SELECT note_id, regexp_extract_all(note_text, '[A-Za-z]+') AS words
      FROM (SELECT DISTINCT note_id, note_text FROM notes))
"""

PHRASE_HITS = f"""
SELECT note_id, phrase
FROM ({NOTE_WORDS}) JOIN ({PHRASE_WORDS}) USING (word)
GROUP BY note_id, phrase, n_words
HAVING count(DISTINCT word) = n_words
"""

KEYWORD_HITS = f"SELECT DISTINCT note_id FROM ({PHRASE_HITS})"

WORKLIST = f"""
SELECT *, row_number() OVER (ORDER BY note_id) AS rn, (rn - 1) // 10000 AS batch_no
FROM (SELECT DISTINCT note_id, patient_id, chart_id, station, etl_date FROM notes)
WHERE note_id IN ({KEYWORD_HITS}) AND note_id NOT IN (SELECT note_id FROM note_ledger)
"""

NOTE_STATES = """
SELECT note_id,
    CASE WHEN count(l.note_id) = 0 THEN 'unprocessed'
         WHEN count(n.note_id) = 0 THEN 'archived'
         WHEN max(n.etl_date) > max(l.etl_date) THEN 'reloaded'
         ELSE 'current' END AS note_state,
    count(l.note_id) AS ledger_rows,
    max(l.etl_date) AS ledger_date,
    bool_or(n.note_id IS NOT NULL AND l.note_id IS NOT NULL
            AND n.patient_id IS DISTINCT FROM l.patient_id) AS patient_changed
FROM (SELECT DISTINCT * FROM notes) n FULL JOIN note_ledger l USING (note_id)
GROUP BY note_id
"""

MASTER_LEDGER = """
SELECT * FROM note_ledger
QUALIFY row_number() OVER (
    PARTITION BY note_id
    ORDER BY etl_date DESC NULLS LAST, patient_id NULLS LAST, chart_id NULLS LAST,
             station NULLS LAST) = 1
"""
