"""Storage locations of the job-managed tables that are seeded from the input tables."""

from typing import NamedTuple

from chartsift.sources.folders import Folder
from chartsift.sources.schemas import (
    INSTANCE_SAVES,
    MENTIONS,
    NOTE_LEDGER,
    PATIENT_SAVES,
)
from chartsift.sources.tables import Table


class Stores(NamedTuple):
    """The input folder, plus optional folders whose tables override some of the inputs.

    ``review_dir`` overrides ``mentions``, ``instance_saves`` and ``patient_saves``. ``job_dir``
    overrides ``note_ledger``.
    """

    input_dir: str
    review_dir: str | None = None
    job_dir: str | None = None


# Data source for predefined queries: the input folder alone, or with job-managed overrides.
Source = str | Stores


def ledger_table(job_folder: Folder) -> Table:
    return Table(job_folder / "ledger", NOTE_LEDGER)


def mention_table(review_folder: Folder) -> Table:
    return Table(review_folder / "mentions", MENTIONS)


def instance_annotation_table(review_folder: Folder) -> Table:
    return Table(review_folder / "annotations/instance_annotations", INSTANCE_SAVES)


def patient_annotation_table(review_folder: Folder) -> Table:
    return Table(review_folder / "annotations/patient_annotations", PATIENT_SAVES)
