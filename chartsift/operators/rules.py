"""Parse rule files: one ``pattern@identifier`` per line, where the pattern is a Java regex."""

import logging
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    contains,
    elt,
    exists,
    forall,
    get,
    isnull,
    lit,
    lower,
    regexp_extract,
    try_reflect,
    when,
)

from chartsift.functions.anchors import extract_anchor_sets
from chartsift.functions.arrays import bind_once
from chartsift.functions.columns import complex_literal
from chartsift.functions.text import is_blank, strip
from chartsift.sources.frames import collect_bounded

log = logging.getLogger(__name__)

USABLE = "usable"

_RULE_SCHEMA = "rule_no int, line_no bigint, pattern string, identifier string, anchors array<array<string>>"


class Rule(NamedTuple):
    """A valid rule. When rules conflict, the lowest ``line_no`` takes precedence."""

    line_no: int
    pattern: str
    identifier: str


class RuleSet:
    """The valid rules of one file in line order. Rows reference a rule by index, ``rule_no``."""

    def __init__(self, rules: Iterable[Rule]):
        self._rules = sorted(rules)
        self._anchors = [extract_anchor_sets(rule.pattern) for rule in self._rules]

    @classmethod
    def from_lines(cls, lines: DataFrame, file_name: str = "rules") -> "RuleSet":
        """Build a rule set from ``line_no`` and ``line_text``. Log and skip invalid lines."""
        return cls.from_checked(
            collect_bounded(validate_rules(lines), "rules"), file_name
        )

    @classmethod
    def from_checked(cls, validated_lines: Iterable[Row], file_name: str) -> "RuleSet":
        """Like :meth:`from_lines`, but takes rows collected from :func:`validate_rules`."""
        rules = []
        for line in validated_lines:
            if line.status == USABLE:
                rules.append(Rule(line.line_no, line.pattern, line.identifier))
            else:
                log.warning(
                    "%s, line %d is not used: %s", file_name, line.line_no, line.status
                )
        return cls(rules)

    def __iter__(self) -> Iterator[Rule]:
        return iter(self._rules)

    @property
    def prefilters(self) -> list[str]:
        """One RE2 pattern per rule that matches any text the rule can match, once lowercased."""
        return ["|".join(anchors[0]) for anchors in self._anchors]

    def at(self, rule_no: Column | str) -> Column:
        """Return the rule at an index as a struct of ``line_no``, ``pattern``, ``identifier``."""
        return get(self._array, rule_no)

    def apply(
        self, rule_no: Column | str, build_expr: Callable[[str], Column]
    ) -> Column:
        """Return the string expression ``build_expr(pattern)`` for the rule at ``rule_no``.

        Spark recompiles a column pattern whenever it changes between rows, but compiles a literal
        only once. ``elt`` evaluates only the selected branch.
        """
        branches = [build_expr(rule["pattern"]) for rule in self._described] or [
            lit("")
        ]
        return elt(
            (col(rule_no) if isinstance(rule_no, str) else rule_no) + 1, *branches
        )

    def worth_trying(self, text: Column | str) -> Column:
        """Return an array of candidate rules whose anchor sets all match the given short text."""

        def filter_by_anchors(lowercased: Column) -> Column:
            def contains_any(anchors: Column) -> Column:
                return exists(anchors, lambda anchor: contains(lowercased, anchor))

            return F.filter(
                self._array, lambda rule: forall(rule["anchors"], contains_any)
            )

        return bind_once(lower(text), filter_by_anchors)

    @cached_property
    def _described(self) -> list[dict]:
        return [
            rule._asdict()
            | {
                "rule_no": i,
                "pattern": _guard_surrogate_pairs(rule.pattern, anchors[0]),
                "anchors": anchors,
            }
            for i, (rule, anchors) in enumerate(zip(self._rules, self._anchors))
        ]

    @cached_property
    def _array(self) -> Column:
        return complex_literal(self._described, f"array<struct<{_RULE_SCHEMA}>>")


def validate_rules(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``line_text`` into ``pattern``, ``identifier`` and ``status``.

    Lines are split on the last ``@``. The status is ``no_delimiter``, ``no_identifier``,
    ``bad_pattern``, ``matches_empty`` or, if all checks pass, ``usable``.
    """
    line = when(contains("line_text", lit("@")), col("line_text"))
    pattern, raw_identifier = (
        regexp_extract(line, "(?s)(.*)@(.*)", group) for group in (1, 2)
    )
    identifier = strip(raw_identifier)
    # Spark's built-in regex functions fail the query on an invalid pattern; this call returns null.
    # For a valid pattern, it returns "x" if and only if the pattern matches the empty string.
    java_method = lit("org.apache.commons.lang3.RegExUtils"), lit("replaceFirst")
    probe = try_reflect(*java_method, lit(""), pattern, lit("x"))
    status = (
        when(isnull(pattern), "no_delimiter")
        .when(identifier == "", "no_identifier")
        .when(isnull(probe), "bad_pattern")
        .when(probe == "x", "matches_empty")
        .otherwise(USABLE)
    )
    parsed_columns = {"pattern": pattern, "identifier": identifier, "status": status}
    return (
        lines.filter(~is_blank("line_text"))
        .withColumns(parsed_columns)
        .drop("line_text")
    )


def _guard_surrogate_pairs(pattern: str, anchors: tuple[str, ...]) -> str:
    """Prevent zero-length matches inside a surrogate pair (e.g. an emoji), which Java allows.

    Only patterns without anchors can produce zero-length matches. A quoted section or comment may
    extend to the end of the pattern, so patterns that may contain one cannot be wrapped in a group.
    """
    if any(anchors) or r"\Q" in pattern or "#" in pattern:
        return pattern
    return rf"(?![\uDC00-\uDFFF])(?:{pattern})"
