import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.odd_tables import write_edge_case_tables

SYNTHETIC = "made_up"
TEST_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.default.parallelism": "4",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=f"sf0.01,{SYNTHETIC}",
        help=f"folders under TEST_DATA_DIR to run the jobs on; {SYNTHETIC} stands for tables that the tests build",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a half-hour UTC offset and a DST change within the data to expose time zone dependence."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=TEST_SPARK_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd-tables"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic dataset that is large enough for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def data_dir(request) -> str:
    """Return a dataset directory, parametrized by the `--tables` option."""
    if request.param == SYNTHETIC:
        return request.getfixturevalue("odd_dir")
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


@pytest.fixture
def executed_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written, checkpointed or collected, including intermediate ones."""
    plans, empty_df = [], spark.range(0)

    def spy_on(cls: type, method_name: str, get_df) -> None:
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().executedPlan().toString())
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on(type(empty_df.write), "parquet", lambda writer: writer._df)
    for action in ("checkpoint", "collect"):
        spy_on(type(empty_df), action, lambda df: df)
    return plans


@pytest.fixture
def largest_python_batch(spark, monkeypatch, tmp_path_factory):
    """Restore Spark's default Arrow byte limit and return a callable for the largest Python input batch, in bytes."""
    sizes_dir = tmp_path_factory.mktemp("batch-sizes")
    df_class = type(spark.range(0))
    original_method = df_class.mapInArrow

    def record_batch_sizes(batches):
        for batch in batches:
            (sizes_dir / str(batch.nbytes)).touch()
            yield batch

    def wrapper(df, func, schema):
        return original_method(
            df, lambda batches: func(record_batch_sizes(batches)), schema
        )

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    monkeypatch.setattr(df_class, "mapInArrow", wrapper)
    return lambda: max(int(path.name) for path in sizes_dir.iterdir())
