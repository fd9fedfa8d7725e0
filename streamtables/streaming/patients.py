"""Check-in status and event count of every patient, kept while the log streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamtables.session import tune, work_path
from streamtables.streaming.jobs import log_source, run_until_caught_up
from streamtables.streaming.keyed import fold_by_arrival, read_state

FIELDS = "status string, running_count bigint, record_count bigint"


def next_status(before: tuple[str | None, int | None, int], status: str | None) -> tuple[str | None, int | None, int]:
    """Stored status, events since the last null one, and all records, after one more record.

    A first status is stored as it is, 'check-out' deletes a stored one, and any
    other text replaces it by 'test'.  A null status leaves it and resets the count.
    """
    stored, running, records = before
    if status is None:
        return stored, None, records + 1
    after = status if stored is None else None if status == "check-out" else "test"
    return after, (running or 0) + 1, records + 1


def patient_state_stream(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Every patient's status and event counts, read from the job's state.

    The job also appends each record's new status and counts to a changelog under
    ``state_dir``/changelog; a deleted status is null there.  When late records change
    what was written before, the changed rows are appended again.
    """
    tune(spark)
    root = state_dir or work_path(spark, "patient_state_stream")
    changes = fold_by_arrival(log_source(spark, tables_dir, "patient_events", max_files_per_trigger), "patient_key", "status", (None, None, 0), next_status, FIELDS)

    def start(checkpoint: str):
        return changes.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(f"{root}/changelog")

    run_until_caught_up(start, f"{root}/checkpoint")
    return read_state(spark, f"{root}/checkpoint", "latest").select("patient_key", "status", "running_count", "record_count")
