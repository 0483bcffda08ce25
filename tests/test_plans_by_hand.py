"""Compare queries that use Java regexes or approximations with brute-force Python references."""

from collections import Counter

from chartsift.plans import batch, cohort, lexicon, review, text
from tests import by_hand
from tests.by_hand import WHITESPACE, group_by, instances, count_distinct, notes, rules
from tests.support import assert_same_rows, read_table, to_tuples


def get_unflagged_instances(data_dir):
    exclusions = rules(data_dir, "exclusions")
    return [
        inst
        for inst in instances(data_dir)
        if inst.context_flag(exclusions)[1] == "None"
    ]


def month_of(note):
    return note["etl_date"] and note["etl_date"].date().replace(day=1)


def is_close_estimate(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_note_sentences(spark, any_tables):
    expected = [
        (note["note_id"], sent_num, *sentence)
        for note in notes(any_tables)
        for sent_num, sentence in enumerate(by_hand.sentences(note["note_text"]))
    ]
    assert_same_rows(text.note_sentences(spark, any_tables), expected)


def test_abbreviation_aware_sentences_cover_each_note_exactly(spark, any_tables):
    rows = sorted(to_tuples(text.abbreviation_aware_sentences(spark, any_tables)))
    by_note = group_by(rows, lambda row: row[0])
    for note in notes(any_tables):
        note_text, prev_end = note["note_text"] or "", 0
        for i, (_, sent_num, start, sentence) in enumerate(
            by_note.get(note["note_id"], [])
        ):
            assert sent_num == i and start >= prev_end and len(sentence) <= 200
            assert (
                note_text[prev_end : start + len(sentence)].lstrip(WHITESPACE)
                == sentence
            )
            prev_end = start + len(sentence)
        assert not note_text[prev_end:].strip(WHITESPACE)


def test_term_matches(spark, any_tables):
    result_df = text.term_matches(spark, any_tables)
    assert_same_rows(
        result_df, (inst.values(*result_df.columns) for inst in instances(any_tables))
    )


def test_instance_contexts(spark, any_tables):
    result_df = text.instance_contexts(spark, any_tables)
    assert_same_rows(
        result_df, (inst.values(*result_df.columns) for inst in instances(any_tables))
    )


def test_span_marked_contexts(spark, any_tables):
    expected = [
        (inst.instance_id, inst.note_id, inst.span_marked_context())
        for inst in instances(any_tables)
    ]
    assert_same_rows(text.span_marked_contexts(spark, any_tables), expected)


def test_exclusion_flags(spark, any_tables):
    exclusions = rules(any_tables, "exclusions")
    expected = [
        (inst.instance_id, *inst.context_flag(exclusions))
        for inst in instances(any_tables)
    ]
    assert_same_rows(text.exclusion_flags(spark, any_tables), expected)


def test_span_exclusion_flags(spark, any_tables):
    exclusions = rules(any_tables, "exclusions")
    expected = [
        (inst.instance_id, *inst.span_flag(exclusions))
        for inst in instances(any_tables)
    ]
    assert_same_rows(text.span_exclusion_flags(spark, any_tables), expected)


def test_whole_note_matches(spark, any_tables):
    expected = {}
    for note in notes(any_tables):
        note_text = note["note_text"] or ""
        sent_num_by_offset = {
            start + i: sent_num
            for sent_num, (start, sentence) in enumerate(by_hand.sentences(note_text))
            for i in range(len(sentence))
        }
        for line_no, pattern, _ in rules(any_tables, "terms_draft"):
            for match in pattern.finditer(note_text):
                sent_nums = {
                    sent_num_by_offset[i]
                    for i in range(*match.span())
                    if note_text[i] not in WHITESPACE
                }
                if len(sent_nums) == 1:
                    span = note["note_id"], match.start(), match.end() - 1
                    expected.setdefault(
                        span, (*span, *sent_nums, line_no, match.group())
                    )
    assert_same_rows(text.whole_note_matches(spark, any_tables), expected.values())


def test_longest_term_matches(spark, any_tables):
    def contains_span(outer, inner):
        is_contained = (
            outer.span_start <= inner.span_start and inner.span_end <= outer.span_end
        )
        return is_contained and outer is not inner

    result_df = text.longest_term_matches(spark, any_tables)
    expected = [
        (
            *inst.values(*result_df.columns[:-1]),
            sum(contains_span(inst, other) for other in note_instances),
        )
        for note_instances in group_by(
            instances(any_tables), lambda inst: inst.note_id
        ).values()
        for inst in note_instances
        if not any(contains_span(other, inst) for other in note_instances)
    ]
    assert_same_rows(result_df, expected)


def test_rule_yield(spark, any_tables):
    expected = []
    for line_no, _, identifier in rules(any_tables, "terms"):
        matches = [
            inst
            for inst in instances(any_tables)
            if (line_no, identifier) in inst.found_by
        ]
        n_notes = count_distinct(inst.note_id for inst in matches)
        n_attributed = sum(inst.line_no == line_no for inst in matches)
        n_exclusive = sum(len(inst.found_by) == 1 for inst in matches)
        expected.append(
            (line_no, identifier, len(matches), n_notes, n_attributed, n_exclusive)
        )
    assert_same_rows(lexicon.rule_yield(spark, any_tables), expected)


def test_unmapped_terms(spark, any_tables):
    entries = read_table(any_tables, "term_categories")
    mapped_terms = {
        entry["norm_term"] for entry in entries if entry["category1"] is not None
    }
    expected = [
        (
            term,
            len(matches),
            count_distinct(inst.note_id for inst in matches),
            count_distinct(inst.patient_id for inst in matches),
            Counter(sorted(inst.matched_term for inst in matches)).most_common(1)[0][0],
        )
        for term, matches in group_by(
            instances(any_tables), lambda inst: inst.norm_term
        ).items()
        if term not in mapped_terms
    ]
    assert_same_rows(lexicon.unmapped_terms(spark, any_tables), expected)


def test_keyword_recall_gaps(spark, any_tables):
    hit_ids = by_hand.hit_ids(any_tables)
    expected = []
    for term, matches in group_by(
        instances(any_tables), lambda inst: inst.norm_term
    ).items():
        note_ids = {inst.note_id for inst in matches}
        hit_patient_ids = {
            inst.patient_id for inst in matches if inst.note_id in hit_ids
        }
        n_missed_patients = count_distinct(
            {inst.patient_id for inst in matches} - hit_patient_ids
        )
        recall = len(note_ids & hit_ids) / len(note_ids)
        expected.append(
            (term, len(note_ids), len(note_ids - hit_ids), recall, n_missed_patients)
        )
    assert_same_rows(lexicon.keyword_recall_gaps(spark, any_tables), expected)


def test_exclusion_impact(spark, any_tables):
    exclusions = rules(any_tables, "exclusions")
    all_instances = instances(any_tables)
    term_counts = Counter(inst.norm_term for inst in all_instances)
    groups = group_by(
        all_instances, lambda inst: (inst.context_flag(exclusions)[1], inst.norm_term)
    )
    expected = [
        (
            category,
            term,
            len(matches),
            sum(inst.span_flag(exclusions)[1] == "None" for inst in matches),
            count_distinct(inst.patient_id for inst in matches),
            len(matches) / term_counts[term],
        )
        for (category, term), matches in groups.items()
        if category != "None"
    ]
    assert_same_rows(lexicon.exclusion_impact(spark, any_tables), expected)


def test_lexicon_change_impact(spark, any_tables):
    old, new = (
        {
            inst.values("instance_id", "note_id", "norm_term"): inst.identifier
            for inst in matches
        }
        for matches in (instances(any_tables), instances(any_tables, "terms_draft"))
    )
    change_types = {
        (False, True): "added",
        (True, False): "removed",
        (True, True): "relabelled",
    }
    expected = [
        (*key, change_types[key in old, key in new], old.get(key), new.get(key))
        for key in old | new
        if old.get(key) != new.get(key)
    ]
    assert_same_rows(lexicon.lexicon_change_impact(spark, any_tables), expected)


def test_approx_matched_counts(spark, any_tables):
    by_term = group_by(instances(any_tables), lambda inst: inst.norm_term)
    rows = to_tuples(lexicon.approx_matched_counts(spark, any_tables))
    assert sorted(row[0] for row in rows) == sorted(by_term)
    for term, n_instances, n_notes, n_patients in rows:
        assert n_instances == len(by_term[term])
        assert is_close_estimate(
            n_notes, count_distinct(inst.note_id for inst in by_term[term])
        )
        assert is_close_estimate(
            n_patients, count_distinct(inst.patient_id for inst in by_term[term])
        )


def test_approx_cohort_sizes(spark, any_tables):
    hit_notes = [
        note
        for note in notes(any_tables)
        if note["note_id"] in by_hand.hit_ids(any_tables)
        and None not in (note["patient_id"], note["etl_date"])
    ]
    by_month = group_by(hit_notes, month_of)
    cumulative_patient_ids = set()
    rows = sorted(to_tuples(cohort.approx_cohort_sizes(spark, any_tables)))
    assert [row[0] for row in rows] == sorted(by_month)
    for month, n_notes, n_patients, n_cumulative in rows:
        patient_ids = {note["patient_id"] for note in by_month[month]}
        cumulative_patient_ids |= patient_ids
        assert n_notes == len(by_month[month])
        assert is_close_estimate(n_patients, len(patient_ids))
        assert is_close_estimate(n_cumulative, len(cumulative_patient_ids))


def test_approx_probability_quantiles(spark, any_tables):
    scored_rows = [
        row
        for row in read_table(any_tables, "mentions")
        if row["probability"] is not None
    ]
    valid_rows = [row for row in scored_rows if 0 <= row["probability"] <= 1]
    groups = group_by(valid_rows, lambda row: (row["category1"], row["prediction"]))
    rows = to_tuples(review.approx_probability_quantiles(spark, any_tables))
    expected = [
        (*key, percentile, len(groups[key]))
        for key in groups
        for percentile in (5, 25, 50, 75, 95)
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for *key, percentile, n_rows, estimate in rows:
        values = [row["probability"] for row in groups[tuple(key)]]
        assert estimate in values
        assert (
            100 * sum(value < estimate for value in values) <= (percentile + 1) * n_rows
        )
        assert (
            100 * sum(value <= estimate for value in values)
            >= (percentile - 1) * n_rows
        )


def test_station_cohort_funnel(spark, any_tables):
    hit_ids = by_hand.hit_ids(any_tables)
    matched_ids = hit_ids & {inst.note_id for inst in instances(any_tables)}
    unflagged_ids = hit_ids & {
        inst.note_id for inst in get_unflagged_instances(any_tables)
    }
    by_station_month = group_by(
        notes(any_tables), lambda note: (note["station"], month_of(note))
    )
    expected = [
        (
            *key,
            len(group),
            *(
                sum(note["note_id"] in stage for note in group)
                for stage in (hit_ids, matched_ids, unflagged_ids)
            ),
            count_distinct(
                note["patient_id"] for note in group if note["note_id"] in unflagged_ids
            ),
        )
        for key, group in by_station_month.items()
    ]
    assert_same_rows(cohort.station_cohort_funnel(spark, any_tables), expected)


def test_patient_evidence_timeline(spark, any_tables):
    term_categories = {
        (row["norm_term"], row["category1"])
        for row in read_table(any_tables, "term_categories")
    }
    evidence = [
        (inst.patient_id, category, inst.note)
        for inst in get_unflagged_instances(any_tables)
        for term, category in term_categories
        if term == inst.norm_term and None not in (inst.patient_id, category)
    ]
    expected = []
    for key, group in group_by(evidence, lambda item: item[:2]).items():
        group_notes = [note for *_, note in group]
        dates = sorted(
            note["etl_date"] for note in group_notes if note["etl_date"]
        ) or [None]
        first_note_id = min(
            note["note_id"] for note in group_notes if note["etl_date"] == dates[0]
        )
        distinct_counts = (
            count_distinct(note[name] for note in group_notes)
            for name in ("note_id", "station")
        )
        expected.append(
            (
                *key,
                len(group_notes),
                *distinct_counts,
                dates[0],
                dates[-1],
                first_note_id,
            )
        )
    assert_same_rows(cohort.patient_evidence_timeline(spark, any_tables), expected)


def test_extract_new_instances(spark, any_tables):
    assert_same_rows(
        batch.extract_new_instances(spark, any_tables), by_hand.job_output(any_tables)
    )


def test_batch_metrics(spark, any_tables):
    worklist = by_hand.build_worklist(any_tables)
    expected = []
    for batch_no, offset in enumerate(range(0, len(worklist), 10_000)):
        note_ids = set(worklist[offset : offset + 10_000])
        output = [row for row in by_hand.job_output(any_tables) if row[1] in note_ids]
        instance_ids = {row[0] for row in output}
        flagged_ids = {row[0] for row in output if row[7] != "None"}
        uncategorized_ids = instance_ids - {
            row[0] for row in output if row[9] is not None
        }
        groups = (
            note_ids,
            {row[1] for row in output},
            instance_ids,
            flagged_ids,
            uncategorized_ids,
            output,
        )
        expected.append(
            (batch_no, offset + 1, offset + len(note_ids), *map(len, groups))
        )
    assert_same_rows(batch.batch_metrics(spark, any_tables), expected)


def test_reprocess_reloaded_notes(spark, any_tables):
    notes_by_id = {note["note_id"]: note for note in notes(any_tables)}
    instance_counts = Counter(inst.note_id for inst in instances(any_tables))
    ledger = group_by(read_table(any_tables, "note_ledger"), lambda row: row["note_id"])
    expected = []
    for note_id, records in ledger.items():
        etl_date = notes_by_id.get(note_id, {}).get("etl_date")
        ledger_dates = [record["etl_date"] for record in records if record["etl_date"]]
        if etl_date and ledger_dates and etl_date > max(ledger_dates):
            expected.append(
                (
                    *list(notes_by_id[note_id].values())[:-1],
                    True,
                    instance_counts[note_id],
                )
            )
        else:
            expected += [(*record.values(), False, None) for record in records]
    assert_same_rows(batch.reprocess_reloaded_notes(spark, any_tables), expected)
