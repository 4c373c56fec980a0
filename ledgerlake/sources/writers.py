"""Writing curated tables so that a rerun replaces, never duplicates, its output.

A *versioned table* is a folder holding ``versions/<id>/`` data folders and a
``_commits/<id>[~<tag>].json`` marker per finished write.  A write puts all its data
in a new version folder and only then publishes its marker (written under a
hidden name and renamed into place), so readers, which take the newest
committed version, see either the old table or the new one, never a
half-written mix.  Nothing is deleted: earlier versions stay until an operator
removes them.

An *appended table* holds ``batch=<id>/attempt=<a>/`` folders.  A batch counts
as written once one of its attempts has a marker ``_batches/<id>/<a>.json``;
writing a batch that is already complete is a no-op, which makes retried
appends idempotent, and readers only see attempts with a marker.

Markers are tiny files written through the Hadoop FileSystem API, so a
commit costs no Spark job; row counts are observed while the data is written.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(
        s.getPath().getName() for s in fs.listStatus(p) if not s.getPath().getName().startswith((".", "_"))
    )


def _publish(spark: SparkSession, folder: str, name: str, payload: dict) -> None:
    """Write a small JSON file under a hidden name, then rename it into place."""
    fs, dir_path = _fs(spark, folder)
    fs.mkdirs(dir_path)
    jvm = _jvm(spark)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{folder}/.{name}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(json.dumps(payload).encode("utf-8")))
    out.close()
    if not fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")):
        raise OSError(f"could not publish {folder}/{name}")


def _read_json(spark: SparkSession, path: str) -> dict:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        text = _jvm(spark).org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)


def new_version_id() -> str:
    """Time-ordered unique id, so the newest version sorts last."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def _write_observed(df: DataFrame, path: str, partition_by: list[str] | None) -> int:
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def commit_table(
    df: DataFrame,
    table_path: str,
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
    tag: str = "",
    extra: dict | None = None,
) -> str:
    """Write ``df`` as a new version of the table and commit it; returns the version id.

    With ``partition_by`` the rows are written one folder per value and, with
    ``sort_within``, sorted inside each file.  ``extra`` is stored in the
    commit marker (small job state such as counters).
    """
    spark = df.sparkSession
    vid = new_version_id()
    data = df.sortWithinPartitions(*sort_within) if sort_within else df
    rows = _write_observed(data, f"{table_path}/versions/{vid}", partition_by)
    payload = {"version": vid, "tag": tag, "rows": rows, **(extra or {})}
    _publish(spark, f"{table_path}/_commits", _marker_name(vid, tag), payload)
    return vid


def commit_together(frames: dict[str, DataFrame], root: str, tag: str = "", extra: dict | None = None) -> str:
    """Write several tables as one new version of ``root``: readers see all of them change, or none.

    ``extra`` is stored in the commit marker.
    """
    vid, rows = new_version_id(), {}
    for name, df in frames.items():
        rows[name] = _write_observed(df, f"{root}/versions/{vid}/{name}", None)
    spark = next(iter(frames.values())).sparkSession
    _publish(spark, f"{root}/_commits", _marker_name(vid, tag), {"version": vid, "tag": tag, "rows": rows, **(extra or {})})
    return vid


def read_together(spark: SparkSession, root: str, name: str, version: str | None = None) -> DataFrame:
    """One of the tables that ``commit_together`` wrote, by default in the newest version."""
    vid = version or current_version(spark, root)
    if vid is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(f"{root}/versions/{vid}/{name}")


def read_all_together(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table's rows in all versions, for tables of which each version holds only new rows."""
    return spark.read.parquet(*[f"{root}/versions/{vid}/{name}" for vid in _commits(spark, root)])


def tagged_version(spark: SparkSession, table_path: str, tag: str) -> str:
    """The first version committed with this tag."""
    return next(vid for vid, own in _commit_markers(spark, table_path) if own == tag)


def _marker_name(vid: str, tag: str) -> str:
    # The tag is part of the name, so one listing answers "was this tag committed?".
    return f"{vid}~{tag}.json" if tag else f"{vid}.json"


def _commit_markers(spark: SparkSession, table_path: str) -> list[tuple[str, str]]:
    """``(version, tag)`` of every commit, oldest first."""
    out = []
    for name in _list_names(spark, f"{table_path}/_commits"):
        if name.endswith(".json"):
            vid, _, tag = name[:-5].partition("~")
            out.append((vid, tag))
    return out


def _commits(spark: SparkSession, table_path: str) -> list[str]:
    return [vid for vid, _ in _commit_markers(spark, table_path)]


def current_version(spark: SparkSession, table_path: str) -> str | None:
    versions = _commits(spark, table_path)
    return versions[-1] if versions else None


def commit_info(spark: SparkSession, table_path: str, version: str | None = None) -> dict:
    """The marker of a committed version (newest by default): version, tag, rows."""
    markers = dict(_commit_markers(spark, table_path))
    vid = version or (max(markers) if markers else None)
    if vid is None or vid not in markers:
        raise FileNotFoundError(f"no committed version {version or ''} under {table_path}")
    return _read_json(spark, f"{table_path}/_commits/{_marker_name(vid, markers[vid])}")


def has_commit_tagged(spark: SparkSession, table_path: str, tag: str) -> bool:
    return any(t == tag for _, t in _commit_markers(spark, table_path))


def version_before(spark: SparkSession, table_path: str, tag: str) -> str | None:
    """The last version committed before the one tagged ``tag``, or the newest if there is none."""
    earlier = None
    for vid, own in _commit_markers(spark, table_path):
        if own == tag:
            break
        earlier = vid
    return earlier


def read_table(spark: SparkSession, table_path: str, version: str | None = None) -> DataFrame:
    """A committed version of a versioned table, by default the newest."""
    vid = version or current_version(spark, table_path)
    if vid is None:
        raise FileNotFoundError(f"no committed version under {table_path}")
    return spark.read.parquet(f"{table_path}/versions/{vid}")


def append_batch(
    df: DataFrame, table_path: str, batch_id: str, extra: dict | None = None, partition_by: list[str] | None = None
) -> bool:
    """Write ``df`` as batch ``batch_id`` unless that batch is already complete.

    Returns True when it wrote.  Each attempt writes its rows, then its marker;
    a crash in between leaves rows no reader sees, and the retry writes the
    batch again under a new attempt.  ``extra`` is stored in the marker.
    """
    spark = df.sparkSession
    if batch_complete(spark, table_path, batch_id):
        return False
    attempt = new_version_id()
    rows = _write_observed(df, f"{table_path}/batch={batch_id}/attempt={attempt}", partition_by)
    _publish(spark, f"{table_path}/_batches/{batch_id}", f"{attempt}.json", {"attempt": attempt, "rows": rows, **(extra or {})})
    return True


def batch_info(spark: SparkSession, table_path: str, batch_id: str) -> dict:
    """The marker of a complete batch: its first attempt, rows and extra values."""
    folder = f"{table_path}/_batches/{batch_id}"
    return _read_json(spark, f"{folder}/{_list_names(spark, folder)[0]}")


def batch_complete(spark: SparkSession, table_path: str, batch_id: str) -> bool:
    return bool(_list_names(spark, f"{table_path}/_batches/{batch_id}"))


def complete_attempts(
    spark: SparkSession, table_path: str, without: str | None = None, only: Iterable[str] | None = None
) -> list[str]:
    """Data folders of complete batches, all or ``only`` these, but ``without`` (the first marked attempt of each)."""
    folders = []
    for batch in _list_names(spark, f"{table_path}/_batches") if only is None else only:
        if batch == without:
            continue
        marks = [n[:-5] for n in _list_names(spark, f"{table_path}/_batches/{batch}") if n.endswith(".json")]
        if marks:
            folders.append(f"{table_path}/batch={batch}/attempt={marks[0]}")
    return folders


def read_appended(spark: SparkSession, table_path: str, schema: str | None = None) -> DataFrame:
    """All complete batches of an appended table."""
    folders = complete_attempts(spark, table_path)
    if not folders:
        if schema is None:
            raise FileNotFoundError(f"no complete batches under {table_path}")
        return spark.createDataFrame([], schema)
    if schema is not None:
        return spark.read.schema(schema).parquet(*folders)
    return spark.read.parquet(*folders)
