"""Heuristics for deciding whether a period or line break is a sentence boundary."""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from chartsift.functions.scanning import has_match
from chartsift.functions.shipping import register_module_by_value

register_module_by_value(__name__)

# Non-breaking abbreviations: more text always follows, so their period never ends a sentence.
LEADING_ABBREVIATIONS = """
    approx capt cf col cpl dr drs e.g esp i.e incl lt maj mr mrs mt mx prof pvt rev sgt viz vs
""".split()
# Titles matched case-sensitively, because their uppercase forms are clinical terms.
CASED_TITLES = ["Ft", "Gen", "Ms", "St"]
# Abbreviations that end a sentence only when followed by an uppercase letter.
CLOSING_ABBREVIATIONS = """
    appt apr aug ave blvd cap caps cm co dec dept dx etc ext feb fig ft hosp hr hrs hx inc jan jr
    jul jun kg lb lbs mar max mcg mg min ml mm mo mos neg no nov oct oz pos prn pt pts rd rm rx sec
    sep sept sr sx tab tabs tbsp tel temp tsp tx vol wk wks wt yr yrs
""".split()
# Words that cannot end a sentence, so a line break after them is treated as a line wrap.
LINKING_WORDS = """
    a an and are as at by for from in is near not of on or speaks the to was were with
""".split()


def _build_ending_pattern(*alternatives: str) -> str:
    return rf"(?:^|[^\pL\pN./'°-])(?:{'|'.join(alternatives)})\.$"


def _build_ignore_case_pattern(words: Iterable[str]) -> str:
    return f"(?i:{'|'.join(map(re.escape, words))})"


_TITLE = _build_ending_pattern(
    _build_ignore_case_pattern(LEADING_ABBREVIATIONS), *CASED_TITLES
)
_INITIAL = _build_ending_pattern(r"\p{Lu}")
_KIND_OR_UNIT = r"(?:\d|(?i:vitamin|hepatitis|type|group|plan))\p{Zs}\p{Lu}\.$"
_LIST_NUMBER = r"(?:^|\n|[:;]\s)\s*\d{1,2}\.$"
_SHORT_FORM = _build_ending_pattern(_build_ignore_case_pattern(CLOSING_ABBREVIATIONS))
_DOTTED_FORM_OR_ELLIPSIS = r"\.\pL?\.$"
_QUOTED_STOP = r"""[.!?]["')\]]$"""
_STARTS_WITH_CAPITAL = r"^\s*\p{Lu}"

_LIST_ITEM = r"^\s*(?:[-*•]|\d{1,2}[.)])[ \t]+\S"
_RULED_LINE = r"^\s*[-=_*]{3,}\s*$"
_ENDS_IN_PLAIN_WORD = r"(?:^|\s)[\p{Ll}\pN](?:\S*[\pL\pN])?\s*$"
_ENDS_IN_LINKING_WORD = rf"(?:^|\s){_build_ignore_case_pattern(LINKING_WORDS)}\s*$"


def detect_continuations(segments: pa.Array) -> np.ndarray:
    """Flag segments, split at candidate boundaries, whose sentence continues in the next one."""
    capital_follows = np.roll(has_match(segments, _STARTS_WITH_CAPITAL), -1)
    is_ambiguous = has_match(
        segments, f"{_SHORT_FORM}|{_DOTTED_FORM_OR_ELLIPSIS}|{_QUOTED_STOP}"
    )
    return (
        has_match(segments, _TITLE)
        | has_match(segments, _LIST_NUMBER)
        | (has_match(segments, _INITIAL) & ~has_match(segments, _KIND_OR_UNIT))
        | (is_ambiguous & ~capital_follows)
    )


def detect_line_boundaries(lines: pa.Array) -> np.ndarray:
    """Return whether each line except the last ends a sentence, even without punctuation.

    A trailing capitalised word may be the first half of a name, so it does not imply a boundary.
    """
    line, next_line = lines[:-1], lines[1:]
    may_end = has_match(line, _ENDS_IN_PLAIN_WORD) & ~has_match(
        line, _ENDS_IN_LINKING_WORD
    )
    return (
        has_match(line, _RULED_LINE)
        | has_match(next_line, f"{_LIST_ITEM}|{_RULED_LINE}")
        | (may_end & has_match(next_line, _STARTS_WITH_CAPITAL))
    )
