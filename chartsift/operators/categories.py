"""The manually maintained mapping from normalized terms to origin categories."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, sort_array

from chartsift.operators.lookups import LookupTable

# Placeholder written to output tables when no exclusion or second category applies.
NO_CATEGORY = "None"


class TermMap:
    """Looks up categories by exact ``norm_term``. Entries have no unique key and may repeat."""

    def __init__(self, entries: DataFrame):
        self.entries = entries
        self._lookup = LookupTable(entries, "norm_term")

    def categorize(self, df: DataFrame) -> DataFrame:
        """Left join to the map entries; a row with an unlisted term is kept without a category."""
        return self._lookup.join(df, "left").fillna({"category2": NO_CATEGORY})

    def per_category(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and distinct ``category1``, dropping unmapped terms."""
        return self._lookup.join(df, "inner", self.pairs())

    def with_category_set(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the sorted categories of each row's term as an array, null if it has none."""
        categories = sort_array(collect_set("category1")).alias(output_col)
        category_sets = self._categorized().groupBy("norm_term").agg(categories)
        return self._lookup.join(df, "left", category_sets)

    def unmapped(self, df: DataFrame) -> DataFrame:
        """Return the rows whose term has no category."""
        return self._lookup.join(df, "left_anti", self._categorized())

    def pairs(self) -> DataFrame:
        """Return the distinct (``norm_term``, ``category1``) pairs where both are non-null."""
        return self._categorized().distinct()

    def _categorized(self) -> DataFrame:
        return self.entries.select("norm_term", "category1").dropna()
