import io
import os
import pickle
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
import pytest
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from geoseason import limits
from geoseason.plans.inputs import Inputs
from geoseason.sources.tables import read_table, create_small_table
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a time zone with daylight saving, to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


class PackageBlockingUnpickler(pickle.Unpickler):
    def find_class(self, module: str, name: str):
        assert not module.startswith(
            "geoseason"
        ), f"A task would have to import {module}.{name}."
        # Broadcast variables can only be resolved on a worker, so unpickle them as their ids.
        return (
            int
            if module == "pyspark.core.broadcast"
            else super().find_class(module, name)
        )


@pytest.fixture(autouse=True)
def tasks_carry_their_code(monkeypatch) -> None:
    """Fail if a function serialised for executors requires the package to be installed there."""
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer: CloudPickleSerializer, value: object) -> bytes:
        pickled = original_dumps(serializer, value)
        PackageBlockingUnpickler(io.BytesIO(pickled)).load()
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write a dataset that has centres but no photos, labelled points or export lines."""
    empty_tables = dict.fromkeys(("photos", "photo_lines", "labelled_points"), [])
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"), odd_tables.rows() | empty_tables
    )


@pytest.fixture(scope="session")
def exports(spark, small_dir, tmp_path_factory) -> Path:
    """Write the small dataset's export lines to text files and return their directory."""
    export_dir = tmp_path_factory.mktemp("exports")
    for file_id, lines in (
        read_table(spark, small_dir, "photo_lines").toPandas().groupby("file_id")
    ):
        text = "\n".join(lines.sort_values("line_no").line) + "\n"
        (export_dir / f"{file_id}.csv").write_text(text, encoding="utf-8")
    return export_dir


@pytest.fixture(scope="session", params=["medium_dir", "odd_dir"])
def data(request, spark) -> Inputs:
    """Parametrise a test over a realistic dataset and a handwritten edge-case dataset."""
    return Inputs(spark, request.getfixturevalue(request.param))


@pytest.fixture(scope="session")
def members(data) -> pd.DataFrame:
    """Return the valid photos in `data`, each assigned to its nearest supplied centre."""
    return data.in_hotspots(data.photos()).toArrow().to_pandas()


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from rows, with a coordinate schema by default."""
    return lambda rows, ddl="latitude double, longitude double": create_small_table(
        spark, rows, ddl
    )


@pytest.fixture
def scans(spark, monkeypatch) -> list[str]:
    """Record the FileScan nodes in the physical plan of every collect and Parquet write."""
    file_scans: list[str] = []

    def spy_on(cls: type, method_name: str, get_df: Callable) -> None:
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plan = get_df(self)._jdf.queryExecution().sparkPlan().toString()
            file_scans.extend(re.findall("FileScan .*", plan))
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on(type(spark.range(0)), "collect", lambda df: df)
    spy_on(DataFrameWriter, "parquet", lambda writer: writer._df)
    return file_scans


@pytest.fixture
def tight_limits(spark) -> Iterator[None]:
    """Lower the size limits so that small inputs exercise the large-scale code paths."""
    overrides = {
        limits.BROADCAST_ROWS: 15,
        limits.ROWS_PER_SHARD: 40,
        limits.EDGES_PER_TASK: 25,
    }
    for limit, size in overrides.items():
        spark.conf.set(limit.setting, size)
    yield
    for limit in overrides:
        spark.conf.unset(limit.setting)


@pytest.fixture(params=["default limits", "tight limits"])
def either_strategy(request) -> None:
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")
