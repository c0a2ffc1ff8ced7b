"""Test helpers for comparing results and inspecting Spark query plans and execution metrics."""

import math
import re
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ablens.plans.skew import HOT_KEY_ROWS_CONF
from ablens.queries.catalog import with_shared_views
from ablens.sources import folders
from ablens.sources.schemas import TABLE_SCHEMAS

# Force large-table query plans: disable broadcast joins and lower the hot key threshold to five rows.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_CONF: "5",
}

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(400)


@contextmanager
def settings(spark, values):
    """Temporarily override the session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@dataclass
class ExecutionMetrics:
    """Spark execution metrics collected during a ``watching`` block."""

    read_rows: int = 0
    shuffled_rows: int = 0
    moved_bytes: int = 0
    rows_per_task: list = field(default_factory=list)
    plans: list = field(default_factory=list)

    @property
    def largest_task(self):
        """The maximum number of shuffle records read by a single task."""
        return max(map(max, self.rows_per_task))

    @property
    def largest_share(self):
        """The maximum fraction of a stage's shuffle records read by one task, among stages reading over 2,000."""
        return max(
            max(task_rows) / sum(task_rows)
            for task_rows in self.rows_per_task
            if sum(task_rows) > 2_000
        )

    def scans_of(self, path_pattern):
        """Count the Parquet scans whose location matches ``path_pattern``."""
        return sum(
            len(re.findall(rf"FileScan parquet .*Location: [^]]*{path_pattern}", plan))
            for plan in self.plans
        )


@contextmanager
def watching(spark):
    """Yield ``ExecutionMetrics`` for the block's stages and queries, populated from Spark's status stores on exit."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    app_store = context.statusStore()
    sql_store = spark._jsparkSession.sharedState().statusStore()
    as_list = jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_latest_ids():
        """Run a marker query, drain the listener bus and return the latest job and SQL execution ids."""
        spark.range(1, numPartitions=1).collect()
        context.listenerBus().waitUntilEmpty()
        return (
            app_store.jobsList(None).head().jobId(),
            sql_store.executionsList().last().executionId(),
        )

    metrics, (first_job_id, first_execution_id) = ExecutionMetrics(), get_latest_ids()
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield metrics
    last_job_id, last_execution_id = get_latest_ids()
    for stage_id in {
        sid
        for job_id in range(first_job_id, last_job_id)
        for sid in as_list(app_store.job(job_id).stageIds())
    }:
        stage = app_store.lastStageAttempt(stage_id)
        metrics.read_rows += stage.inputRecords()
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.moved_bytes += (
            stage.shuffleWriteBytes() + stage.diskBytesSpilled() + stage.outputBytes()
        )
        if stage.shuffleReadRecords() > 500:
            tasks = as_list(app_store.taskList(stage_id, 0, stage.numTasks()))
            metrics.rows_per_task.append(
                [
                    task.taskMetrics().get().shuffleReadMetrics().recordsRead()
                    for task in tasks
                ]
            )
    for stage_id in range(first_execution_id, last_execution_id):
        # In this loop, the ids are SQL execution ids.
        metrics.plans += [
            node.desc() for node in as_list(sql_store.planGraph(stage_id).allNodes())
        ]


class SimulatedWriteFailure(Exception):
    """Simulates a job crashing during a write."""


def inject_write_failure(table_name):
    """Patch ``write_table`` to fail on the named table, leaving its data files without a success marker."""
    write_table = folders.write_table

    def write_or_fail(df, path, *args, **kwargs):
        written_df = write_table(df, path, *args, **kwargs)
        if f"/{table_name}/" in f"{path}/":
            Path(path, folders.SUCCESS_MARKER).unlink()
            raise SimulatedWriteFailure(path)
        return written_df

    return mock.patch.object(folders, "write_table", write_or_fail)


def list_data_files(folder):
    """Recursively list the part files in a directory. File names are unique to each write."""
    return set(Path(folder).rglob("part-*"))


def run_sql(data_dir, query):
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def select(data_dir, query):
    """Run a query with the shared views available and return a pandas DataFrame."""
    return run_sql(data_dir, with_shared_views(query)).to_pandas()


def create_df(spark, records, ddl):
    """Create a DataFrame from tuples. Uses Arrow to avoid starting Python workers to read it."""
    schema = StructType.fromDDL(ddl)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def table(spark, name, records):
    """Create a DataFrame from dicts using the named table's schema."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[name])),
        TABLE_SCHEMAS[name],
    )


def rows(df, *columns):
    """Collect a DataFrame's rows as tuples, preserving their order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_rows(actual, expected, ordered=False):
    """Assert that the rows match, including duplicates. Floats are compared with a tolerance."""
    actual = actual if isinstance(actual, list) else rows(actual)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, query):
    """Assert that column names, types and rows match the query result, in order if it ends with ORDER BY."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert [_field_signature(field) for field in actual.schema] == [
        _field_signature(field) for field in expected.schema
    ]
    actual_rows, expected_rows = (
        [tuple(row.values()) for row in table.to_pylist()]
        for table in (actual, expected)
    )
    assert_rows(
        actual_rows,
        expected_rows,
        ordered=bool(re.search(r"^ORDER BY", query, re.MULTILINE)),
    )


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def student_t_p_value(t, dof):
    """Compute the two-sided p-value by numerically integrating Student's t density, with t = sqrt(dof) tan(a)."""

    def integrate(limit):
        angles = (_NODES + 1) * limit / 2
        return limit * (
            _WEIGHTS @ np.exp((dof - 1) / 2 * np.log1p(-np.sin(angles) ** 2))
        )

    # The density has a cusp at the end of the range for small dof, and vanishes well before it for large dof.
    upper_limit = min(math.pi / 2, 40 / math.sqrt(dof))
    normalizer = (
        integrate(upper_limit)
        if dof > 100
        else math.sqrt(math.pi) * math.gamma(dof / 2) / math.gamma((dof + 1) / 2)
    )
    return (
        1 - integrate(min(math.atan(abs(t) / math.sqrt(dof)), upper_limit)) / normalizer
    )


def _field_signature(field):
    return field.name, re.sub(r"list<\w+: ", "list<", str(field.type))


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
