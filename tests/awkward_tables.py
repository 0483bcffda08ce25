"""Small edge-case tables: nulls, duplicates, ties, skewed keys, irregular whitespace and Unicode.

All people, places, notes and comments here are synthetic test data.
"""

import math
import random
from datetime import UTC, datetime, timedelta

HOT_PATIENT = "0000000017"
CLASSES = (
    "Other",
    "Patient",
    "Direct ancestor",
    "Patient native speaker",
    "Patient lived or lives",
    "Patient_negated",
    "Patient was born/from",
    "Patient speaks",
)
TEMPLATES = (
    "Back from a trip to {}.",
    "Pt is a {} adult.",
    "Mother was {}!",
    "First language: {}",
    "Lived in {} for years.",
    "Denies being {}.",
    "Born in {}?",
    "Also speaks {} well.",
)
SPELLINGS = (
    "Velmoran",
    "VELMORA",
    "velmoran and Velmorans, Velmoran",
    "Tessuvan",
    "Free Tessuvan",
    "Outer\r\nIslander",
    "outer\n\nislander",
    "Mainlander, Outer-Islander",
    "islander of the far outer bank",
    "Ombrala (West)",
    "Jovrenese ",
    "Dr. Quov",
    "Quov",
    "field clinic Velmora",
    "Tēssuva",
    "velmorén",
    "Vellmorran",
    "tesuvan",
    "\u212aaldiru",
    "Kaldiru",
    "velmora.desk@mail.invalid",
)
FILLERS = (
    "No new concerns.",
    "Temp 37.8\xa0°C 🙂.",
    'Says "a<b & c>d", \\n or NA...',
    "word " * 60,
    "=" * 450,
    "🙂" * 201,
)
SEPARATORS = (
    " ",
    "  ",
    "\n",
    "\r\n",
    "\n\n",
    "\r\n \r\n",
    "\t",
    "\x0b",
    "\f",
    "\xa0",
    "",
)
COMMENTS = (
    None,
    "",
    " ",
    "NA",
    '"',
    '""',
    "a,b",
    " it's\\",
    "two\r\nlines\n",
    "#🙂\r",
    "\\N",
)

TERM_RULES = (
    r"(?i)\b(mainlander)?(,|\s+or)?\s*outer[\s-]+islander\b@broad",
    r"(?i)\bvelmora(ns?)?\b@east",
    r"(?i)\bvelmoran\b@people",
    "",
    r"(?i)\bt[eē]ssuvan?\b@ east ",
    r"(?i)\bfree\s+tessuvan\b@east",
    r"(?i)\bombrala\s+\(west\)@north",
    r"(?i)\bjovrenese[\s-]*@mainland",
    r"\b(Quov|Kaldiru)\b@north",
    r"\b(Mainlander)?@empty at most places",
    r"\s{2}@blank",
    r"(?i)\bvelmoran\b@people",
    r"(?i)\bwuthenese\b@never",
    r"(broken@bad",
)
DRAFT_RULES = (
    r"(?i)(?<!dr\.\s)\bquov\b@north",
    r"(?i)\bvelmoran\b@people",
    *TERM_RULES[:2],
    r"(?i)\bjovrenese[\s-]*@mainland",
    r"\s+@blank",
    r"\.\s+Q\w+@across",
    "no delimiter",
    "x*@empty",
    "quov@ ",
)
EXCLUSION_RULES = (
    r"(?i)\bfield\s+clinic\s+velmora@care site",
    r"(?i)velmora\.desk@[a-z]+\.invalid@mail",
    r"(?i)\bdr\.?\s+quov\b@staff",
    r"\b(trip to \w)?@travel",
    r"well\. @across",
    r"\r\n@blank",
)
KEYWORDS = (
    "Velmoran ",
    "VELMORAN",
    "",
    "--",
    "Outer Islander",
    "islander, outer outer",
    "free tessuvan born",
    "Ombrala (West)",
    "Kaldiru",
    "Quov",
    "velmora",
    "wuthenese",
)
TERM_MAP = (
    ("velmoran", "Eastreach", "Velmoran", "N"),
    ("velmoran", "Eastreach", "Velmoran", "N"),
    ("velmora", "Eastreach", None, "Y"),
    ("velmora", "Islander", "Velmoran", None),
    ("tessuvan", "Eastreach", "Tessuvan", "N"),
    ("tessuvan", None, None, None),
    ("outer islander", "Islander", None, "N"),
    ("ombrala (west)", "Northreach", "Ombralan", "Y"),
    ("quov", None, "Quovese", "Y"),
    ("Kaldiru", "Eastreach", None, None),
    (None, "Broad", None, None),
)


def render_marked_text(template: str, term: str) -> str:
    return template.format(f" [TERM] {term} [/TERM] ")


def label_codes() -> list[tuple]:
    return [
        *(
            (kind, name, code)
            for kind in ("class", "adjudication")
            for code, name in enumerate(CLASSES)
        ),
        *(("annotation", name, code) for code, name in enumerate(CLASSES) if code != 5),
        ("class", "Self", 1),
        ("adjudication", "Name", 0),
        ("adjudication", "Undecided", None),
        ("annotation", "Undecided", None),
        ("annotation", "It's new", 9),
        *(
            ("assessment", name, None)
            for name in ("Documented", "Suggested", "Unclear", "Negated")
        ),
    ]


class _RandomDataGenerator(random.Random):
    """Generates low-cardinality random values so that ties and key collisions are common."""

    def one(self, *values):
        return self.choice(values)

    def patient(self) -> str | None:
        return self.one(
            HOT_PATIENT, f"{self.randrange(40):010d}", self.known_patient(), None
        )

    def known_patient(self) -> str:
        return self.choice([f"{self.randrange(30):010d}"] * 9 + ["", "7"])

    def instant(self) -> datetime:
        midnight = datetime(2024, self.randint(1, 4), 1, tzinfo=UTC)
        return midnight + timedelta(microseconds=self.one(-1, 0, 5 * 3600 * 10**6))

    def instance(self) -> str:
        return self.choice(["9_0_4"] + [f"{self.randrange(150)}_0_4"] * 5)

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        """Return the rows in random order with duplicates, skewed so the first row makes up a third."""
        skewed_rows = rows + self.sample(rows, len(rows) // 8)
        skewed_rows += rows[:1] * (len(skewed_rows) // 2)
        self.shuffle(skewed_rows)
        return skewed_rows

    def note_text(self) -> str:
        def generate_sentence() -> str:
            mention = self.choice(TEMPLATES).format(self.choice(SPELLINGS))
            return self.one(mention, self.choice(FILLERS))

        parts = (
            self.choice(SEPARATORS) + generate_sentence()
            for _ in range(self.randint(0, 7))
        )
        return "".join(parts) + self.choice(SEPARATORS)

    def record(self, note_id: int) -> tuple:
        chart = self.one(None, self.randrange(150))
        station = self.one(None, 1, 1, 2)
        return (
            note_id,
            self.patient(),
            chart,
            station,
            self.one(None, *[self.instant()] * 5),
        )

    def mention(self) -> tuple:
        snippet = render_marked_text(self.choice(TEMPLATES), self.choice(SPELLINGS))
        edge_case_snippet = self.one(
            None, "", "[/TERM] a [TERM]", "[TERM] &amp; [/term]\nb", "\uffff🙂"
        )
        edge_case_score = self.one(
            None, math.nan, math.inf, -0.5, 1.5, 0.0, 1.0, 0.5, 0.99, 0.55
        )
        return (
            self.instance(),
            self.patient(),
            self.one("velmoran", "velmoran", "velmora", "quov", "Velmoran", None),
            self.one(
                "Eastreach",
                "Eastreach",
                "Northreach",
                "Islander",
                "Broad",
                "Unsorted",
                None,
            ),
            self.one(
                "Patient",
                "Patient",
                "Other",
                "Other",
                "Self",
                "patient",
                None,
                *CLASSES,
            ),
            self.one(edge_case_score, round(self.random(), 2), self.random()),
            self.one(
                snippet,
                snippet,
                snippet.lower(),
                snippet + FILLERS[2],
                edge_case_snippet,
            ),
        )

    def patient_details(self) -> tuple:
        free_text = [self.choice(COMMENTS) for _ in range(4)]
        birth_state = self.one(
            None, "", " VELMORA,", "Outer-Islander", "outer\t islander", "Quov"
        )
        facility = (
            self.one(None, "North", "South"),
            "Port",
            self.one(None, "", "AA", "BB"),
        )
        return self.known_patient(), *free_text, birth_state, *free_text[:3], *facility

    def instance_save(self, save_id: int) -> tuple:
        return (
            save_id,
            self.one(None, "unknown", *[self.instance()] * 12),
            self.one(None, "ana", "ana", "Bo", "cy", "dee", "éli"),
            self.one(
                None, "Patient ", "Undecided", "It's new", *CLASSES, *CLASSES[:2] * 5
            ),
            self.one(None, 2, *[0, 1] * 6),
            self.choice(COMMENTS),
            self.instant(),
        )

    def patient_save(self, save_id: int) -> tuple:
        assessment = self.one(
            None, "documented", "Documented", "Documented", "Unclear", "Negated"
        )
        instance_id = self.one(None, self.instance())
        comments = self.choices(COMMENTS, k=2)
        return (
            save_id,
            self.patient(),
            instance_id,
            assessment,
            *comments,
            self.instant(),
        )

    def example(self, example_id: int) -> tuple:
        label = self.randrange(len(CLASSES))
        text = render_marked_text(TEMPLATES[label], self.choice(SPELLINGS))
        overlong_text = "x " * 254 + text
        edge_case_text = self.one(
            None, "", " \n", "a[TERM]b[/TERM]c", "[/TERM] [TERM]", overlong_text
        )
        return (
            example_id,
            self.one(edge_case_text, *[text] * 5),
            self.one(None, "patient", "Name", "Undecided", *[CLASSES[label]] * 20),
            self.one("develop", "develop", "develop", "holdout", "retired"),
        )


def build_tables(seed: int = 7) -> dict[str, list[tuple]]:
    gen = _RandomDataGenerator(seed)
    noon = datetime(2024, 2, 1, 12, tzinfo=UTC)
    notes = [
        (-5, HOT_PATIENT, 1, 1, noon, "Pt is a Velmoran adult."),
        *((*gen.record(k), gen.one(None, *[gen.note_text()] * 15)) for k in range(160)),
    ]
    hot_mention = (
        "9_0_4",
        HOT_PATIENT,
        "velmoran",
        "Eastreach",
        "Patient",
        0.75,
        "[TERM] v [/TERM]",
    )
    rule_files = {
        "terms": TERM_RULES,
        "terms_draft": DRAFT_RULES,
        "exclusions": EXCLUSION_RULES,
    }
    return {
        "notes": gen.with_copies(notes),
        "note_ledger": gen.with_copies(
            [gen.record(gen.randint(90, 200)) for _ in range(120)]
        ),
        "keyword_lines": list(enumerate(KEYWORDS, 1)),
        "rule_lines": [
            (name, 2 * line_no, line)
            for name, lines in rule_files.items()
            for line_no, line in reversed(list(enumerate(lines, 1)))
        ],
        "term_categories": list(TERM_MAP),
        "label_codes": label_codes(),
        "adjudications": [gen.example(k) for k in range(-3, 400)],
        "mentions": gen.with_copies(
            [hot_mention, *(gen.mention() for _ in range(900))]
        ),
        "patients": gen.with_copies([gen.patient_details() for _ in range(40)]),
        "structured_origins": [
            (f"{k:010d}", *(gen.one(None, 0, 0, 0, 0, -1, 2) for _ in range(5)))
            for k in range(10, 45)
        ],
        "instance_saves": gen.with_copies(
            [gen.instance_save(k) for k in range(-2, 330)]
        ),
        "patient_saves": gen.with_copies([gen.patient_save(k) for k in range(120)]),
    }
