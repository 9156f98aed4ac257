import json
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from airloom.session import build_session
from tests.awkward import generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "airloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # A large, fractional UTC offset with DST exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            # Java 17's default charset when no locale is set. Non-ASCII names must not be corrupted by it.
            "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
            # Fail any plan that contains an implicit cross join.
            "spark.sql.crossJoin.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def stage_plans(monkeypatch):
    """Capture the physical plan of every DataFrame that a job checkpoints or writes as Parquet."""
    plans = []

    def with_plan_capture(method, get_df):
        def wrapper(instance, *args, **kwargs):
            plans.append(
                re.sub(
                    r"#\d+L?",
                    "",
                    get_df(instance)._jdf.queryExecution().executedPlan().toString(),
                )
            )
            return method(instance, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        DataFrame, "checkpoint", with_plan_capture(DataFrame.checkpoint, lambda df: df)
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        with_plan_capture(DataFrameWriter.parquet, lambda writer: writer._df),
    )
    return plans


@pytest.fixture
def stage_tasks(spark, tmp_path_factory):
    """Return a function that runs an action and returns its task metrics from the event log, grouped by stage."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )

    def collect_task_metrics(action):
        log_dir = tmp_path_factory.mktemp("events")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "job",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            conf,
            sc.hadoopConfiguration(),
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        metrics_by_stage = defaultdict(list)
        for event in map(json.loads, (log_dir / "job").read_bytes().splitlines()):
            if "Task Metrics" in event:
                metrics_by_stage[event["Stage ID"]].append(event["Task Metrics"])
        return list(metrics_by_stage.values())

    return collect_task_metrics
