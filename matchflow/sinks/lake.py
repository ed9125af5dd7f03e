"""Writes into the lake zones: date-partitioned snapshot tables and raw landings.

Tables are Parquet folders partitioned by ``snapshot_date`` (``key=value``
folders), so dated reads prune partitions. A run replaces exactly the dates it
writes and leaves the others untouched.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.dates import parse_run_date
from matchflow.session import work_dir
from matchflow.sources import files

# Characters that partition folders hold as %XX.
UNSAFE = r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]"""


def write_date(df: DataFrame, table: str, run_date) -> str:
    """Replace one date of a table with ``df`` (without its ``snapshot_date`` column).

    Writing straight into the date's folder clears it even when ``df`` is empty, so
    an empty rerun leaves the date with no rows.
    """
    path = f"{table.rstrip('/')}/snapshot_date={parse_run_date(run_date).isoformat()}"
    df.drop("snapshot_date").write.mode("overwrite").parquet(path)
    return path


def by_date(df: DataFrame) -> DataFrame:
    """Bring the rows of a date together before a dated write, so the number of files follows
    the data and not tasks times dates. Adaptive execution splits dates too large for one task."""
    return df.hint("rebalance", F.col("snapshot_date"))


def _file_names(spark, table: str, date) -> set[str]:
    """Names of the files a date of a table consists of."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/snapshot_date={date.isoformat()}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {f.getPath().getName() for f in fs.listStatus(path)} - {"_SUCCESS"} if fs.exists(path) else set()


def has_date(spark, table: str, run_date) -> bool:
    """Whether a date of a table has been written, with or without rows."""
    return bool(_file_names(spark, table, parse_run_date(run_date)))


def write_dates(df: DataFrame, table: str, dates=()) -> None:
    """Replace the dates present in ``df`` (dynamic partition overwrite).

    ``dates`` are all dates the run stands for. Those without a row in ``df`` lose the rows an
    earlier run wrote; they are told by their files, which the write left as they were.
    """
    spark = df.sparkSession
    before = {d: _file_names(spark, table, d) for d in dates}
    (by_date(df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").parquet(table))
    after = {d: _file_names(spark, table, d) for d in dates}
    stale = [d for d in dates if before[d] and before[d] == after[d]]
    if dates and not any(after.values()):
        stale.append(dates[0])  # an empty date gives a table without rows its columns
    for d in stale:
        write_date(df.limit(0), table, d)


def staged(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder, for jobs that write all of it more than once."""
    path = work_dir(df.sparkSession, "staged")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged_by_date(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored by date in the shared checkpoint folder, for jobs that take
    its dates one by one: each then reads the files of its own date only."""
    path = work_dir(df.sparkSession, "staged")
    write_dates(df, path)
    return read_dates(df.sparkSession, path, schema=df.schema).select(*df.columns)


def write_date_once(df: DataFrame, table: str, run_date) -> str:
    """Write one date only if it is not there yet; raises (and changes nothing) otherwise."""
    path = f"{table.rstrip('/')}/snapshot_date={parse_run_date(run_date).isoformat()}"
    df.drop("snapshot_date").write.mode("errorifexists").parquet(path)
    return path


def read_dates(spark, table: str, first=None, last=None, schema=None) -> DataFrame:
    """A date-partitioned table, optionally limited to ``first``..``last`` (partition pruning).

    With ``schema`` a table without any row yet reads as empty instead of failing.
    """
    reader = spark.read.option("basePath", table)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table)
    if first is not None:
        last = last if last is not None else first
        df = df.where(F.col("snapshot_date").between(F.lit(parse_run_date(first)), F.lit(parse_run_date(last))))
    return df


def write_replicated(df: DataFrame, roots: list[str], table: str, run_date) -> list[tuple[str, bool, str | None]]:
    """Write the same rows under several storage roots, computing them once.

    The rows are checkpointed into the shared checkpoint folder first (reliable,
    lineage cut), then each root gets its own write; a failing root does not stop
    the others. Returns (root, succeeded, error) per root; callers raise afterwards.
    """
    stable = df.checkpoint(eager=True)
    outcomes = []
    for root in roots:
        try:
            write_date(stable, f"{root.rstrip('/')}/{table}", run_date)
            outcomes.append((root, True, None))
        except Exception as exc:
            outcomes.append((root, False, f"{type(exc).__name__}: {str(exc).splitlines()[0]}"))
    return outcomes


LANDING_KEYS = ["dataset", "snapshot_date", "resource_key", "page"]


def _folder(name: str, value) -> str:
    """The ``name=value`` folder that Spark reads ``value`` back from."""
    text = "" if value is None else str(value)
    return f"{name}={re.sub(UNSAFE, lambda m: f'%{ord(m[0]):02X}', text) or '__HIVE_DEFAULT_PARTITION__'}"


def _write_each(rows: DataFrame, root: str, keys: list[str], name: str, write: Callable) -> DataFrame:
    """Write every row as a file of its own in the folder of its ``keys``, from the tasks that hold the rows.

    ``name`` may hold columns in braces; ``write(row, stream)`` gets the row as a record batch. A file is
    written beside its place and then moved there, so readers and repeated tasks find it whole.
    Returns the landing keys and ``response_id`` of the rows written.
    """
    spark, uri = rows.sparkSession, files.arrow_uri(rows.sparkSession, root)
    columns = [*LANDING_KEYS, "response_id"]

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = pafs.FileSystem.from_uri(uri)
        for batch in batches:
            written = batch.select(columns)
            for i, row in enumerate(written.to_pylist()):
                folder = "/".join([top, *(_folder(k, row[k]) for k in keys)])
                store.create_dir(folder, recursive=True)
                unfinished = f"{folder}/_{uuid.uuid4().hex}"
                with store.open_output_stream(unfinished, compression=None) as stream:
                    write(batch.slice(i, 1), stream)
                store.move(unfinished, f"{folder}/{name.format(**row)}")
            yield written

    path = work_dir(spark, "landings")
    rows.mapInArrow(write_files, rows.select(*columns).schema).write.parquet(path)
    return spark.read.parquet(path)


def land_responses(responses: DataFrame, raw_root: str, one_per_path: bool = False) -> DataFrame:
    """Land responses in the raw zone under dataset/date/key/page, body unchanged.

    Per path the latest fetch (then highest response id) wins, unless the caller has
    already chosen ``one_per_path``, and a rerun replaces the same paths only. Each landing is a Parquet file that keeps its
    ``response_id``, ``file_name`` and ``fetched_at``. Returns the keys and ``response_id`` of what was landed.
    """
    from matchflow.sources.responses import latest_first, standing

    kept = ["response_id", "file_name", "status", "body", "error", "fetched_at"]

    def write(row: pa.RecordBatch, stream) -> None:
        pq.write_table(pa.Table.from_batches([row.select(kept)]), stream, compression="zstd", use_dictionary=False,
                       write_statistics=False, store_schema=False)

    rows = responses.select(*LANDING_KEYS, *kept)
    latest = rows if one_per_path else standing(rows, LANDING_KEYS, latest_first())
    return _write_each(latest, raw_root, LANDING_KEYS, "landed.parquet", write)


def read_landed(spark, raw_root: str, columns: str) -> DataFrame:
    """The landings below ``raw_root``: their keys and ``columns`` (names and types), read by many tasks."""
    names = [c.split()[0] for c in columns.split(",")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = pafs.FileSystem.from_uri(uri)
        for batch in batches:
            for path in batch["path"].to_pylist():
                with store.open_input_file(path) as file:
                    found = pq.ParquetFile(file).read(columns=names, use_threads=False)
                yield from found.add_column(0, "path", pa.array([path] * len(found), pa.string())).to_batches()

    uri = files.arrow_uri(spark, raw_root)
    rows = files.list_tree(spark, raw_root).select("path").mapInArrow(read, f"path string, {columns}")

    def key(name: str) -> Column:
        return files.folder_value("path", name)

    return rows.select(key("dataset").alias("dataset"), key("snapshot_date").cast("date").alias("snapshot_date"),
                       key("resource_key").alias("resource_key"), key("page").cast("int").alias("page"), *names)


def land_files(responses: DataFrame, folder: str) -> None:
    """Write each body, unchanged, as a compressed text file of its own under date and key, named by its page.
    A rerun replaces the files of the same pages only."""
    def write(row: pa.RecordBatch, stream) -> None:
        stream.write(gzip.compress((row["body"][0].as_py() or "").encode(), 6, mtime=0))

    _write_each(responses.select(F.lit(None).cast("string").alias("dataset"), *LANDING_KEYS[1:], "response_id", "body"), folder,
                ["snapshot_date", "resource_key"], "page-{page}.json.gz", write)


def land_daily(responses: DataFrame, raw_root: str, dataset: str) -> None:
    """Land a dataset's pages as one collection per date; a rerun replaces whole dates."""
    from matchflow.sources.responses import keep_first, latest_first

    latest = keep_first(responses, ["snapshot_date", "page"], latest_first())
    (by_date(latest.select("snapshot_date", "page", "response_id", "file_name", "status", "body", "error", "fetched_at"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_date").parquet(f"{raw_root.rstrip('/')}/{dataset}"))


def _versions(spark, table: str, complete: bool = True) -> list[int]:
    """Numbers of a table's versions; also of those whose write failed, unless ``complete``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    done = []
    for name in names:
        if name.startswith("version=") and (
                not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table}/{name}/_SUCCESS"))):
            done.append(int(name.split("=", 1)[1]))
    return sorted(done)


def read_current(spark, table: str) -> DataFrame | None:
    """The latest complete version of a versioned table, or None if it has none yet."""
    versions = _versions(spark, table)
    if not versions:
        return None
    return spark.read.parquet(f"{table.rstrip('/')}/version={versions[-1]:08d}")


def next_version(spark, table: str) -> str:
    """The folder of the next version; numbers of failed writes are not used again."""
    versions = _versions(spark, table, complete=False)
    return f"{table.rstrip('/')}/version={(versions[-1] + 1 if versions else 1):08d}"


def complete_versions(spark, table: str) -> list[str]:
    """The folders of all complete versions, oldest first."""
    return [f"{table.rstrip('/')}/version={v:08d}" for v in _versions(spark, table)]


def write_next_version(df: DataFrame, table: str) -> str:
    """Write ``df`` as the next version of a versioned table.

    A merge reads the current version and writes a new one beside it, so nothing
    is overwritten in place and a failed write leaves the current version as it was
    (a version counts only once its commit marker exists).
    """
    path = next_version(df.sparkSession, table)
    df.write.mode("errorifexists").parquet(path)
    return path
