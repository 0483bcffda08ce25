"""Naive reference implementations of the text operators, processing one note and rule at a time."""

import re
import string
from dataclasses import dataclass
from functools import cache

import numpy as np
import onnxruntime
from tokenizers import Tokenizer

from tests.awkward_tables import CLASSES
from tests.support import read_table

WHITESPACE = string.whitespace


def collapse_whitespace(text: str) -> str:
    return re.sub(f"[{WHITESPACE}]+", " ", text)


def sentences(text: str | None, max_length: int = 200) -> list[tuple[int, str]]:
    """Split the text into (offset, sentence) pairs."""
    text = text or ""
    boundaries = [
        match.start()
        for match in re.finditer(f"[{WHITESPACE}]+", text)
        if text[max(match.start() - 1, 0)] in ".!?" or match.group().count("\n") >= 2
    ]
    result = []
    for start, stop in zip([0, *boundaries], [*boundaries, len(text)]):
        while sentence := text[start:stop].strip(WHITESPACE):
            start = text.index(sentence, start)
            if len(sentence) > max_length:
                length = max(
                    (n for n in range(1, max_length + 1) if sentence[n] in WHITESPACE),
                    default=max_length,
                )
                sentence = sentence[:length].rstrip(WHITESPACE)
            result.append((start, sentence))
            start += len(sentence)
    return result


def compile_java_regex(pattern: str) -> re.Pattern:
    r"""Compile with Java semantics: ASCII character classes and case folding, Unicode-aware ``\b``."""
    return re.compile(pattern.replace(r"\b", r"(?u:\b)"), re.ASCII)


@cache
def rules(data_dir: str, rule_file: str) -> list[tuple[int, re.Pattern, str]]:
    valid_rules = []
    for line in read_table(data_dir, "rule_lines"):
        pattern, delimiter, identifier = line["line_text"].rpartition("@")
        if (
            line["rule_file"] != rule_file
            or not delimiter
            or not identifier.strip(WHITESPACE)
        ):
            continue
        try:
            compiled = compile_java_regex(pattern)
        except re.error:
            continue
        if not compiled.search(""):
            valid_rules.append(
                (line["line_no"], compiled, identifier.strip(WHITESPACE))
            )
    return sorted(valid_rules)


@cache
def notes(data_dir: str) -> list[dict]:
    return list(
        {note["note_id"]: note for note in read_table(data_dir, "notes")}.values()
    )


def extract_words(text: str | None) -> set[str]:
    return {word.lower() for word in re.findall("[A-Za-z]+", text or "")}


@cache
def hit_ids(data_dir: str) -> set[int]:
    phrases = [
        extract_words(line["line_text"])
        for line in read_table(data_dir, "keyword_lines")
    ]
    note_words = {
        note["note_id"]: extract_words(note["note_text"]) for note in notes(data_dir)
    }
    return {
        note_id
        for note_id in note_words
        if any(phrase and phrase <= note_words[note_id] for phrase in phrases)
    }


def build_worklist(data_dir: str) -> list[int]:
    processed_ids = {row["note_id"] for row in read_table(data_dir, "note_ledger")}
    return sorted(hit_ids(data_dir) - processed_ids)


@dataclass
class Instance:
    note: dict
    sentences: list[tuple[int, str]]
    sent_num: int
    span_start: int
    span_end: int
    found_by: list[tuple[int, str]]

    def __post_init__(self):
        self.note_id, self.patient_id = self.note["note_id"], self.note["patient_id"]
        self.instance_id = f"{self.note_id}_{self.span_start}_{self.span_end}"
        self.line_no, self.identifier = min(self.found_by)
        self.raw_term = self.note["note_text"][self.span_start : self.span_end + 1]
        self.matched_term = collapse_whitespace(self.raw_term).strip(" ")
        self.norm_term = re.sub(
            "[/-]", " ", self.matched_term.lower().replace(",", "")
        ).strip(" ")
        sentence = collapse_whitespace(self.sentences[self.sent_num][1])
        self.context = " ".join(self._window(sentence))
        marked_sentence = sentence.replace(
            self.matched_term, f" [TERM] {self.matched_term} [/TERM] "
        )
        self.marker_context = "\n".join(self._window(marked_sentence))

    def _window(self, target_sentence: str) -> list[str]:
        indices = range(
            max(self.sent_num - 2, 0), min(self.sent_num + 3, len(self.sentences))
        )
        return [
            (
                target_sentence
                if k == self.sent_num
                else collapse_whitespace(self.sentences[k][1])
            )
            for k in indices
        ]

    def values(self, *names: str) -> tuple:
        return tuple(getattr(self, name) for name in names)

    def span_marked_context(self) -> str:
        offset, sentence = self.sentences[self.sent_num]
        span = range(self.span_start - offset, self.span_end - offset + 1)
        non_space_indices = [k for k in span if sentence[k] not in WHITESPACE]
        prefix = collapse_whitespace(sentence[: non_space_indices[0]])
        suffix = collapse_whitespace(sentence[non_space_indices[-1] + 1 :])
        return "\n".join(
            self._window(f"{prefix} [TERM] {self.matched_term} [/TERM] {suffix}")
        )

    def context_flag(self, exclusions: list) -> tuple[str, str]:
        for _, pattern, identifier in exclusions:
            for match in pattern.finditer(self.context):
                if match.group():
                    return match.group(), identifier
        return "None", "None"

    def span_flag(self, exclusions: list) -> tuple[str, str]:
        for _, pattern, identifier in exclusions:
            for match in _find_all_matches(pattern, self.note["note_text"]):
                if max(match.start(), self.span_start) < min(
                    match.end(), self.span_end + 1
                ):
                    return match.group(), identifier
        return "None", "None"


@cache
def _find_all_matches(pattern: re.Pattern, text: str) -> list[re.Match]:
    return list(pattern.finditer(text))


@cache
def instances(data_dir: str, rule_file: str = "terms") -> list[Instance]:
    result = []
    for note in notes(data_dir):
        note_sentences, rules_by_span = sentences(note["note_text"]), {}
        for sent_num, (offset, sentence) in enumerate(note_sentences):
            for line_no, pattern, identifier in rules(data_dir, rule_file):
                for match in pattern.finditer(sentence):
                    if match.group().strip(WHITESPACE):
                        span = (
                            sent_num,
                            offset + match.start(),
                            offset + match.end() - 1,
                        )
                        rules_by_span.setdefault(span, []).append((line_no, identifier))
        result += [
            Instance(note, note_sentences, *span, found_by)
            for span, found_by in rules_by_span.items()
        ]
    return result


@cache
def job_output(data_dir: str) -> list[tuple]:
    """Return the expected output rows of the batch job when run without a classifier."""
    worklist_ids = set(build_worklist(data_dir))
    categories = read_table(data_dir, "term_categories")
    null_categories = [dict.fromkeys(("category1", "category2", "is_partial"))]
    instance_columns = (
        "instance_id",
        "note_id",
        "matched_term",
        "norm_term",
        "span_start",
        "span_end",
    )
    return [
        (
            *instance.values(*instance_columns),
            *instance.context_flag(rules(data_dir, "exclusions")),
            instance.marker_context,
            category["category1"],
            "None" if category["category2"] is None else category["category2"],
            category["is_partial"],
        )
        for instance in instances(data_dir)
        if instance.note_id in worklist_ids
        for category in [
            row for row in categories if row["norm_term"] == instance.norm_term
        ]
        or null_categories
    ]


@cache
def _load_onnx_model(data_dir: str) -> tuple[Tokenizer, onnxruntime.InferenceSession]:
    files = {
        row["file_name"]: row["content"] for row in read_table(data_dir, "model_files")
    }
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(files["model.onnx"], options)
    return Tokenizer.from_str(files["tokenizer.json"].decode()), session


@cache
def supplied_verdict(data_dir: str, text: str) -> tuple[str, float]:
    """Return the supplied model's class and probability, truncating to 256 tokens ending in [SEP]."""
    tokenizer, session = _load_onnx_model(data_dir)
    *token_ids, sep_id = tokenizer.encode(text).ids
    ids = np.array([[*token_ids[:255], sep_id]])
    inputs = {
        "input_ids": ids,
        "attention_mask": ids * 0 + 1,
        "token_type_ids": ids * 0,
    }
    exp_logits = np.exp(session.run(None, inputs)[0][0].astype(float))
    return CLASSES[exp_logits.argmax()], float(exp_logits.max() / exp_logits.sum())


def group_by(items, key) -> dict:
    groups = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return groups


def count_distinct(values) -> int:
    return len(set(values) - {None})
