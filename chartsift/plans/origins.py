"""Default origin categories and form columns for the built-in queries."""

from chartsift.operators.cohorts import CohortDefinition

# Values of ``category1``, in the order shown in the review UI.
CATEGORIES = "Broad", "Islander", "Mainland", "Eastreach", "Southreach", "Northreach"

ISLAND_COHORT = CohortDefinition(
    categories=("Islander", "Eastreach", "Southreach", "Northreach"),
    form_columns={
        "Broad": "strc_broad",
        "Northreach": "strc_northreach",
        "Eastreach": "strc_eastreach",
        "Islander": "strc_islander",
    },
    other_answers={"broad": "strc_broad", "other": "strc_other"},
)
