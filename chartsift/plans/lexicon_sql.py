"""DuckDB SQL equivalents of the queries in :mod:`chartsift.plans.lexicon`."""

from chartsift.plans.batch_sql import NOTE_WORDS, PHRASE_HITS, PHRASE_WORDS

PHRASE_HIT_COUNTS = f"""
WITH hits AS (
    SELECT *, count(*) OVER (PARTITION BY note_id) AS n_phrases FROM ({PHRASE_HITS}))
SELECT phrase,
    count(DISTINCT note_id) AS n_notes,
    count(DISTINCT patient_id) AS n_patients,
    count(DISTINCT note_id) FILTER (WHERE n_phrases = 1) AS n_sole_notes
FROM (SELECT DISTINCT phrase FROM ({PHRASE_WORDS}))
LEFT JOIN hits USING (phrase)
LEFT JOIN notes USING (note_id)
GROUP BY phrase
"""

PROXIMITY_HITS = f"""
WITH occurrences AS (
    SELECT * FROM ({NOTE_WORDS}) JOIN ({PHRASE_WORDS}) USING (word) WHERE n_words > 1),
complete AS (
    SELECT a.note_id, a.phrase, reach
    FROM (SELECT *, unnest(range(1, 6)) AS reach FROM occurrences) a
    JOIN occurrences b
      ON b.note_id = a.note_id AND b.phrase = a.phrase
     AND b.place BETWEEN a.place AND a.place + reach
    GROUP BY a.note_id, a.phrase, a.n_words, a.place, reach
    HAVING count(DISTINCT b.word) = a.n_words)
SELECT note_id, phrase, min(reach)::INT AS distance FROM complete GROUP BY note_id, phrase
"""

SPELLING_VARIANTS = f"""
WITH candidates AS (
    SELECT word, count(DISTINCT note_id) AS n_notes, count(*) AS n_occurrences
    FROM ({NOTE_WORDS}) ANTI JOIN term_categories ON word = norm_term
    GROUP BY word),
known AS (
    SELECT DISTINCT norm_term FROM term_categories
    WHERE regexp_full_match(norm_term, '[a-z]{{6,}}'))
SELECT word, norm_term, levenshtein(word, norm_term)::INT AS distance, n_notes, n_occurrences
FROM candidates JOIN known ON levenshtein(word, norm_term) <= 2
"""
