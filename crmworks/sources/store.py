"""Versioned table sets: write several tables, then publish them together.

Parquet folders cannot be updated in place, so each write goes to a new
version folder, and publishing adds a small pointer file naming it. Pointers
are only ever added, never rewritten: the newest pointer names the current
version. Readers resolve the pointer first, so they see every table of a
version or none. Nothing is deleted.

Tables that are loaded in batches are kept in parts, one folder for each batch. A
version of theirs is a list of such folders in its pointer, so that it shares
those of unchanged batches with earlier versions.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

POINTERS = "_versions"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under `path` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def new_id() -> str:
    """A sortable, unique id: milliseconds since the epoch, then random hex."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


def part_name(batch: Column) -> Column:
    """Name of the folder that holds a batch: the batch itself, with unusual characters as ~XX."""
    encoded = F.replace(F.replace(F.url_encode(batch), F.lit("%"), F.lit("~")), F.lit("*"), F.lit("~2A"))
    return F.when(batch == "", "~~").otherwise(F.coalesce(encoded, F.lit("~")))


def publish(tables: Mapping[str, DataFrame], root: str, part_by: Mapping[str, str] | None = None,
            kept: Mapping[str, Mapping[str, str]] | None = None) -> str:
    """Write each table under root/v=<id>/<name>, then add a pointer naming that version.

    `part_by` names the batch column of tables that are kept in parts, and `kept`
    the parts that the version takes over from earlier ones, as `parts` gives
    them. Such a table needs only the rows of its new parts.
    """
    spark = next(iter(tables.values())).sparkSession
    version = f"v={new_id()}"
    folder = f"{root.rstrip('/')}/{version}"
    listed = [(version, None, None, None)]
    for name, df in tables.items():
        target = f"{folder}/{name}"
        if not part_by or name not in part_by:
            df.write.mode("errorifexists").parquet(target)
            continue
        df.withColumn("part", part_name(F.col(part_by[name]))).write.mode("errorifexists").partitionBy("part").parquet(target)
        found = dict((kept or {}).get(name, {}))
        if "" not in found:  # columns of a table without parts
            df.limit(0).write.mode("errorifexists").parquet(f"{folder}/{name}-columns")
            found[""] = f"{version}/{name}-columns"
        found |= {n[5:]: f"{version}/{name}/{n}" for n in children(spark, target) if n.startswith("part=")}
        listed += [(version, name, part, path) for part, path in found.items()]
    spark.createDataFrame(listed, "version string, table string, part string, folder string").coalesce(1) \
        .write.mode("errorifexists").json(f"{root.rstrip('/')}/{POINTERS}/{version}")
    return folder


def parts(spark: SparkSession, root: str) -> dict[str, dict[str, str]]:
    """Parts of the current version's tables: their folders under `root` by name. Tables in one piece have none."""
    folder = current(spark, root)
    found: dict[str, dict[str, str]] = {}
    if folder is not None:
        pointer = f"{root.rstrip('/')}/{POINTERS}/{folder.rsplit('/', 1)[1]}"
        rows = spark.read.schema("table string, part string, folder string").json(pointer).where("table IS NOT NULL")
        for r in rows.collect():
            found.setdefault(r["table"], {})[r["part"]] = r["folder"]
    return found


def read_parts(spark: SparkSession, root: str, folders: Mapping[str, str]) -> DataFrame:
    return spark.read.parquet(*[f"{root.rstrip('/')}/{f}" for f in folders.values()])


def current(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest published version, or None when nothing is published."""
    done = [n for n in children(spark, f"{root.rstrip('/')}/{POINTERS}")
            if exists(spark, f"{root.rstrip('/')}/{POINTERS}/{n}/_SUCCESS")]
    return f"{root.rstrip('/')}/{done[-1]}" if done else None


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    folder = current(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no published tables under {root}")
    listed = parts(spark, root)
    return {n: read_parts(spark, root, listed[n]) if n in listed else spark.read.parquet(f"{folder}/{n}") for n in names}


def write_attempt(df: DataFrame, folder: str) -> str:
    """Write `df` as a new attempt under `folder`; a repeated attempt never replaces an earlier one."""
    target = f"{folder.rstrip('/')}/a={new_id()}"
    df.write.mode("errorifexists").parquet(target)
    return target


def committed_attempt(spark: SparkSession, folder: str) -> str | None:
    """The newest complete attempt under `folder` (attempts of one batch hold the same rows)."""
    done = [n for n in children(spark, folder) if n.startswith("a=")
            and exists(spark, f"{folder.rstrip('/')}/{n}/_SUCCESS")]
    return f"{folder.rstrip('/')}/{done[-1]}" if done else None
