"""Helpers for inspecting Spark physical plans and task metrics."""

import re
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory
from unittest import mock

from pyspark.sql import DataFrameWriter

_UNSCALABLE_PLAN_PATTERNS = {
    "a cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "row-by-row Python": r"BatchEvalPython|ArrowEvalPython",
    "a window over one partition": r"Window .*\n.*Sort .*\n.*Exchange SinglePartition",
}


def get_physical_plan(df):
    """Return the initial physical plan, or the final adaptive plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recording_written_plans():
    plans = []
    original_init = DataFrameWriter.__init__

    def record_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", record_plan):
        yield plans


def find_unscalable_operators(plans):
    return [
        operator
        for operator, pattern in _UNSCALABLE_PLAN_PATTERNS.items()
        if any(re.search(pattern, plan) for plan in plans)
    ]


def measure_shuffle_records(spark, action):
    """Run the action and return its result and the total number of shuffle records written."""
    result, records_written = collect_task_metrics(
        spark, action, "Shuffle Records Written"
    )
    return result, sum(records_written)


def collect_task_metrics(spark, action, metric):
    """Run the action and return its result and the metric's per-task values, read from a dedicated event log."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        spark_conf = sc.getConf().set("spark.eventLog.compress", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "test", jvm.scala.Option.empty(), log_uri, spark_conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            result = action()
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = "".join(
            path.read_text() for path in Path(log_dir).rglob("[!.]*") if path.is_file()
        )
    return result, list(map(int, re.findall(rf'"{metric}":(\d+)', events)))
