"""Code lists that map the values used in forms and training files to the model's classes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import try_element_at

from chartsift.functions.columns import complex_literal, is_one_of
from chartsift.sources.frames import collect_bounded

N_CLASSES = 8

# Class names that the cohort reports depend on.
STATED = "Patient"
NEGATED = "Patient_negated"
BORN = "Patient was born/from"
IRRELEVANT = "Other"
STATED_CLASS = 1


@dataclass(frozen=True)
class CodeLists:
    """Maps each code list's values to optional class numbers. Values must match exactly."""

    lists: dict[str, dict[str, int | None]]

    @classmethod
    def from_table(cls, label_codes: DataFrame) -> "CodeLists":
        lists: dict[str, dict[str, int | None]] = {}
        for row in collect_bounded(label_codes, "label codes"):
            lists.setdefault(row.code_list, {})[row.code_value] = row.class_no
        return cls(lists)

    def is_listed(self, code_list: str, value_col: str) -> Column:
        """Return whether the value of ``value_col`` is in the code list; false for null."""
        return is_one_of(value_col, self.lists.get(code_list, {}))

    def class_no(self, code_list: str, value_col: str) -> Column:
        """Return the class number for the value of ``value_col``, or null if it is unmapped."""
        class_by_value = complex_literal(
            self.lists.get(code_list, {}), "map<string, int>"
        )
        return try_element_at(class_by_value, value_col)

    def class_name(self, class_no: Column) -> Column:
        """Return the class name (the first in sort order if it has several), or null if unnamed."""
        names = complex_literal(self._names(), "map<string, string>")
        return try_element_at(names, class_no.cast("string"))

    def model_class_names(self) -> tuple[str, ...]:
        """Return a name for each classifier output, defaulting to ``LABEL_<number>``."""
        names = self._names()
        return tuple(
            names.get(number, f"LABEL_{number}") for number in range(N_CLASSES)
        )

    def _names(self) -> dict[int, str]:
        entries_desc = sorted(self.lists.get("class", {}).items(), reverse=True)
        return {number: name for name, number in entries_desc if number is not None}
