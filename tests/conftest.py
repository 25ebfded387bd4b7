import os
import time
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ludomart.session import get_checkpoint_dir
from ludomart.sources.locations import Location
from ludomart.sources.warehouse import Warehouse
from tests.compare import physical_plan, recording_writes


@pytest.fixture(scope="session")
def spark():
    # Collected timestamps use the process time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    # Executors often have no UTF-8 locale, so results must not depend on one.
    os.environ["LC_ALL"] = "C"
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # The tests run thousands of tiny, similar plans, so codegen would dominate the runtime.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.driver.extraJavaOptions", "-XX:ReservedCodeCacheSize=512m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a sample export of about 500 apps."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, tmp_path)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def new_scratch_tables(spark):
    """Return a function that counts the scratch tables the test has created and not deleted."""
    checkpoint_dir = Location(spark, get_checkpoint_dir(spark))
    existing_tables = set(checkpoint_dir.glob("ludomart-table-*"))
    return lambda: len(set(checkpoint_dir.glob("ludomart-table-*")) - existing_tables)


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def written_plans(spark):
    """Capture the physical plan of every DataFrame the test writes or checkpoints."""
    plans = []
    with recording_writes(lambda df: plans.append(physical_plan(df))):
        yield plans


@pytest.fixture
def stages(spark, request):
    """Yield a function that returns the metrics of every stage the test has run so far."""
    sc = spark.sparkContext
    job_group = request.node.nodeid
    sc.setLocalProperty("spark.jobGroup.id", job_group)

    def get_stage_metrics():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        store = sc._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        return [
            store.lastStageAttempt(stage_id)
            for stage_id in stage_ids
            if tracker.getStageInfo(stage_id)
        ]

    yield get_stage_metrics
    sc.setLocalProperty("spark.jobGroup.id", None)
