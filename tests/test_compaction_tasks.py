"""Check how compaction is split into tasks, using synthetic messages and the event log of a separate Spark run."""

import json
import os
import shlex
import subprocess
import sys
from pathlib import Path
from random import Random

from facetide.schemas import MESSAGE_SCHEMA
from facetide.sources.tables import list_loads, read_table
from tests.made_up import DAY, make_message, write_rows
from tests.support import assert_same_rows


def collect_task_metrics(log_dir, *cli_args):
    log_dir.mkdir()
    spark_conf = {
        "spark.master": "local[2]",
        "spark.ui.enabled": "false",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": log_dir,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    submit_args = shlex.join(
        [
            *(f"--conf={key}={value}" for key, value in spark_conf.items()),
            "pyspark-shell",
        ]
    )
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": submit_args}
    repo_root = Path(__file__).parents[1]
    # Reading stdout to EOF also waits for the JVM, which finalizes the event log on exit.
    subprocess.check_output(
        [sys.executable, "-m", "facetide", *cli_args],
        env=env,
        cwd=repo_root,
        timeout=300,
    )
    (log_file,) = log_dir.glob("local-*")
    return [
        event["Task Metrics"]
        for event in map(json.loads, log_file.read_text().splitlines())
        if "Task Metrics" in event
    ]


def test_compaction_uses_one_task_per_output_file_without_sorting(spark, tmp_path):
    publish_times = [
        day * DAY + second
        for day, count in enumerate((12, 6, 12))
        for second in range(count)
    ]
    random_bytes = Random(0).randbytes
    batches = [
        [make_message(100 * ts + i, ts, random_bytes(500)) for i in range(20)]
        for ts in publish_times
    ]
    for batch in batches:
        topic = write_rows(tmp_path / "topic", batch, MESSAGE_SCHEMA)
    target_bytes = 8 * max(path.stat().st_size for path in Path(topic).iterdir())

    tasks = collect_task_metrics(
        tmp_path / "log",
        "compact-topic",
        "--topic",
        topic,
        "--target-bytes",
        str(target_bytes),
    )

    write_tasks = [task for task in tasks if task["Output Metrics"]["Records Written"]]
    assert len(write_tasks) == len(list_loads(spark, topic)) == 5
    assert [task["Peak Execution Memory"] for task in write_tasks] == [0] * 5
    assert_same_rows(
        read_table(spark, topic, MESSAGE_SCHEMA),
        [row for batch in batches for row in batch],
    )
