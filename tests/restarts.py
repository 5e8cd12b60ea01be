"""Helpers for running a streaming job over several input batches, with a simulated crash between runs."""

import time
from pathlib import Path

from facetide.sources.dataset import TABLE_SCHEMAS
from facetide.streaming.job import Mode, StreamRun
from tests.brute_force import table
from tests.made_up import at, write_rows

# The cutoffs split the input while windows and sessions are open and timeouts are pending.
_DELIVERY_CUTOFFS = (at(12), at(120))


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it is committed."""
    for commits_dir in Path(checkpoint_dir).rglob("commits"):
        last_batch_id = max(
            (int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()),
            default=None,
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def deliveries(data_dir, table_name, time_col=None):
    """Return a table's schema and its rows in three batches, split by ``time_col`` if set. Ties can span batches."""
    rows = table(data_dir, table_name)
    if time_col is None:
        return TABLE_SCHEMAS[table_name], [
            rows[batch_index::3] for batch_index in range(3)
        ]
    batches = [[], [], []]
    for row_index, row in enumerate(rows):
        batches[
            sum(
                (row[time_col], row_index % 2) > (cutoff, 0)
                for cutoff in _DELIVERY_CUTOFFS
            )
        ].append(row)
    return TABLE_SCHEMAS[table_name], batches


def run_with_restarts(folder, start_job, *inputs):
    """Call ``start_job(run, *input_dirs)`` once per input batch, the last in ``FINAL`` mode, and return the last job."""
    checkpoint_dir = f"{folder}/checkpoint"
    for batch_index, mode in enumerate((Mode.CATCH_UP, Mode.CATCH_UP, Mode.FINAL)):
        delete_last_commit(checkpoint_dir)
        input_dirs = [
            write_rows(f"{folder}/inbox-{n}", batches[batch_index], schema)
            for n, (schema, batches) in enumerate(inputs)
        ]
        job = start_job(StreamRun(checkpoint_dir, mode), *input_dirs)
        job.wait()
    return job


def count_state_rows(job):
    return sum(
        operator.numRowsTotal
        for query in job.queries
        for operator in query.lastProgress.stateOperators
    )


def wait_until(condition, job, timeout_seconds=120):
    """Poll until ``condition`` holds, failing on timeout and propagating any error from the running job."""
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "the job did not get there in time"
        for query in job.queries:
            query.awaitTermination(0.2)
