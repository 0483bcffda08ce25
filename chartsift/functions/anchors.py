"""Extract required literals (anchors) from a regex to filter out most texts before matching."""

import re

MIN_ANCHOR_LENGTH = 3
MAX_ANCHOR_VARIANTS = 4

# The supported subset of Java regex syntax. Patterns that use anything else get no anchors.
_TOKEN = re.compile(
    r"""
      (?P<optional_letter>[A-Za-z]\?[?+]?)
    | (?P<letter>[A-Za-z])
    | (?P<optional>(?:[?*]|\{0+(?:,\d*)?\})[?+]?)
    | (?P<repeated>(?:\+|\{\d+(?:,\d*)?\})[?+]?)
    | (?P<lookaround>\(\?<?[=!])
    | (?P<group>\((?!\?)|\(\?[idmsuU-]*:|\(\?>|\(\?<[A-Za-z0-9]+>)
    | (?P<close>\))
    | (?P<either>\|)
    | (?P<other>
          \(\?[idmsuU-]*\)
        | \[\^?+(?:[^\[\]\\]|\\[^Qc])+\]
        | \\(?:[bBdDsSwWhHvVRAzZGtnrf]|[pP]\{\w+\}|[^A-Za-z0-9])
        | [^\\\[({])
    | (?P<unknown>.)
    """,
    re.VERBOSE | re.DOTALL,
)
_QUOTATION_OR_ESCAPE = re.compile(r"\\Q(.*?)(?:\\E|\Z)|\\.", re.DOTALL)
_UNICODE_FLAG = re.compile(r"\(\?[a-z]*[uU]")
# Under Unicode case folding these also match non-ASCII letters, such as the Kelvin sign.
_UNICODE_FOLDING_LETTERS = "iksIKS"


def extract_anchor_sets(pattern: str) -> list[tuple[str, ...]]:
    """Return sets of lowercase literals; every match of a valid pattern contains one from each.

    Ignoring case, a text cannot match unless it contains a literal from every set. Sets are sorted
    by minimum literal length, descending. If no literal is guaranteed, the only anchor is the
    empty string, which matches any text.
    """
    pattern = _QUOTATION_OR_ESCAPE.sub(_expand_quoted_literal, pattern)
    ambiguous_letters = (
        _UNICODE_FOLDING_LETTERS if _UNICODE_FLAG.search(pattern) else ""
    )
    tokens = [
        ("other" if token[0][0] in ambiguous_letters else token.lastgroup, token[0])
        for token in _TOKEN.finditer(pattern)
    ]
    is_supported = all(kind != "unknown" for kind, _ in tokens)
    anchor_sets = (
        _parse_group_anchors([("close", ")"), *reversed(tokens)])
        if is_supported
        else []
    )
    return [
        tuple(sorted(anchors))
        for anchors in sorted(anchor_sets, key=_min_anchor_length, reverse=True)
    ] or [("",)]


def _expand_quoted_literal(found: re.Match) -> str:
    """Unquote a literal, replacing each non-letter with an escaped dot as a placeholder."""
    return found[0] if found[1] is None else re.sub("[^A-Za-z]", r"\\.", found[1])


def _parse_group_anchors(token_stack: list[tuple[str, str]]) -> list[set[str]]:
    """Pop tokens up to the end of the group and return its anchor sets.

    An alternation yields at most one set: the union of the set with the greatest minimum anchor
    length from each branch.
    """
    branches: list[list[set[str]]] = [[]]
    variants = {""}
    kind = None
    while kind != "close":
        kind, text = token_stack.pop()
        nested_anchors = (
            _parse_group_anchors(token_stack) if kind in ("group", "lookaround") else []
        )
        extended = {variant + text[0].lower() for variant in variants}
        if kind == "letter" and token_stack[-1][0] != "optional":
            variants = extended
            continue
        if _min_anchor_length(variants) >= MIN_ANCHOR_LENGTH:
            branches[-1].append(variants)
        can_extend = kind == "optional_letter" and token_stack[-1][0] == "letter"
        variants = (
            variants | extended
            if can_extend and len(variants) < MAX_ANCHOR_VARIANTS
            else {""}
        )
        if kind == "group" and token_stack[-1][0] != "optional":
            branches[-1].extend(nested_anchors)
        elif kind == "either":
            branches.append([])
    if len(branches) == 1:
        return branches[0]
    if not all(branches):
        return []
    return [
        set().union(
            *(max(anchor_sets, key=_min_anchor_length) for anchor_sets in branches)
        )
    ]


def _min_anchor_length(anchors: set[str]) -> int:
    return min(map(len, anchors))
