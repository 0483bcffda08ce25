"""Persisted state of a batch job run: its batches, attempt history and completion status."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chartsift.operators.picking import last_per_key
from chartsift.sources.folders import SUCCESS_MARKER, Folder
from chartsift.sources.frames import create_local_dataframe
from chartsift.sources.schemas import DOUBLE, INT, LONG, TEXT, build_schema

DONE = "done"
FAILED = "failed"
SKIPPED = "skipped"
# A multi-batch Spark job failed. The failing batch is not yet known, so none uses up an attempt.
GROUP_FAILED = "group_failed"

ATTEMPTS = build_schema(
    batch_no=LONG,
    first_rn=LONG,
    last_rn=LONG,
    attempt=INT,
    status=TEXT,
    error=TEXT,
    matched_notes=LONG,
    output_rows=LONG,
    step_no=LONG,
    step_batches=INT,
    step_seconds=DOUBLE,
)

_PLAN_FILE = "plan.json"


@dataclass(frozen=True)
class Batch:
    """An attempt to process the worklist rows from ``first_rn`` to ``last_rn``, inclusive.

    The two counts are set once the output is written, and the status once the attempt ends.
    """

    batch_no: int
    first_rn: int
    last_rn: int
    attempt: int = 1
    matched_notes: int | None = None
    output_rows: int | None = None
    status: str | None = None
    error: str | None = None


@dataclass(frozen=True)
class Run:
    """One pass over a stored worklist, with its state in its own numbered folder.

    A run consists of numbered steps, each of which attempts a group of batches.
    """

    folder: Folder
    worklist_path: str
    n_notes: int
    batch_size: int

    @classmethod
    def start(
        cls, job_folder: Folder, worklist_path: str, n_notes: int, batch_size: int
    ) -> "Run":
        plan = {
            "worklist_path": worklist_path,
            "n_notes": n_notes,
            "batch_size": batch_size,
        }
        folder = (job_folder / "runs").next_version()
        folder.write_file(_PLAN_FILE, json.dumps(plan))
        return cls(folder, **plan)

    @classmethod
    def latest(cls, job_folder: Folder) -> "Run | None":
        folder = (job_folder / "runs").latest_version(_PLAN_FILE)
        return (
            cls(folder, **json.loads(folder.read_file(_PLAN_FILE))) if folder else None
        )

    @property
    def name(self) -> str:
        """The prefix of this run's part names in the output table and the ledger."""
        return f"run-{self.folder.name}"

    @property
    def is_finished(self) -> bool:
        return bool(self.folder.find(SUCCESS_MARKER))

    def finish(self) -> None:
        self.folder.write_file(SUCCESS_MARKER, "")

    def pending(self) -> list[Batch]:
        """Return the batches that are neither done nor skipped, with their next attempt numbers."""
        last_by_batch = (
            {row.batch_no: row for row in self.last_attempts().collect()}
            if self.n_steps
            else {}
        )
        batches = []
        for batch_no, first_rn in enumerate(
            range(1, self.n_notes + 1, self.batch_size)
        ):
            last_rn = min(first_rn + self.batch_size - 1, self.n_notes)
            previous = last_by_batch.get(batch_no)
            if previous is None or previous.status in (FAILED, GROUP_FAILED):
                attempt = (
                    previous.attempt + (previous.status == FAILED) if previous else 1
                )
                batches.append(Batch(batch_no, first_rn, last_rn, attempt))
        return batches

    @property
    def n_steps(self) -> int:
        return len(self.folder.find("attempts/*.json"))

    def record(self, step_no: int, batches: Sequence[Batch], seconds: float) -> None:
        """Atomically write a step's batch results and its total duration."""
        step = {
            "step_no": step_no,
            "step_batches": len(batches),
            "step_seconds": seconds,
        }
        lines = "".join(json.dumps(asdict(batch) | step) + "\n" for batch in batches)
        n_skipped = sum(batch.status == SKIPPED for batch in batches)
        self.folder.write_file(
            f"attempts/step-{step_no:08d}-{n_skipped}-{SKIPPED}.json", lines
        )

    def attempts(self) -> DataFrame:
        """Return every finished attempt with its status and error."""
        if not self.n_steps:
            return create_local_dataframe(self.folder.spark, [], ATTEMPTS)
        return self.folder.spark.read.schema(ATTEMPTS).json(
            (self.folder / "attempts").path
        )

    def last_attempts(self) -> DataFrame:
        """Return the latest attempt for each batch, without the ``error`` column."""
        return last_per_key(self.attempts().drop("error"), "batch_no", [col("step_no")])

    def count_skipped(self) -> int:
        return sum(
            int(name.split("-")[2]) for _, name in self.folder.find("attempts/*.json")
        )
