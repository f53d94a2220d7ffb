"""Stored table schemas, table reads and versioned table writes.

The three stored tables are listings, products and product_links.  A run writes
the tables that it changes into a new version folder and then points ``_CURRENT``
at it, so readers switch to all tables of the run at once and a failed run leaves
the previous version in place.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_COLUMNS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("marketplace_code", "string"),
    ("source_item_id", "string"),
    ("title", "string"),
    ("brand", "string"),
    ("condition", "string"),
    ("price_cents", "int"),
    ("currency", "string"),
    ("image_url", "string"),
    ("seller_url", "string"),
    ("size", "string"),
    ("color", "string"),
    ("category", "string"),
    ("raw", "string"),
    ("first_seen", "timestamp"),
    ("updated_at", "timestamp"),
]

PRODUCT_COLUMNS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("hash_key", "string"),
    ("brand", "string"),
    ("title", "string"),
    ("category", "string"),
    ("size_norm", "string"),
    ("color_norm", "string"),
    ("image_url", "string"),
    ("min_price_cents", "int"),
    ("currency", "string"),
    ("first_seen", "timestamp"),
    ("last_seen", "timestamp"),
]

LINK_COLUMNS: list[tuple[str, str]] = [
    ("id", "bigint"),
    ("canonical_id", "bigint"),
    ("source_id", "bigint"),
    ("is_primary", "boolean"),
    ("price_cents", "int"),
    ("seller_url", "string"),
    ("active", "boolean"),
    ("created_at", "timestamp"),
]

LISTING_NAMES = [c for c, _ in LISTING_COLUMNS]
PRODUCT_NAMES = [c for c, _ in PRODUCT_COLUMNS]
LINK_NAMES = [c for c, _ in LINK_COLUMNS]

# Columns each feed writes when it merges into listings.
FEED_COLUMNS = {
    "ebay": ["title", "brand", "condition", "price_cents", "currency", "image_url", "seller_url"],
    "reverb": ["title", "brand", "condition", "price_cents", "currency", "image_url", "seller_url"],
    "amazon_asin": ["title", "brand", "price_cents", "currency", "image_url", "seller_url", "category"],
    "amazon_named": ["title", "price_cents", "currency", "image_url", "seller_url", "category"],
    "json": [
        "title", "brand", "condition", "price_cents", "currency", "image_url", "seller_url",
        "size", "color", "category", "raw",
    ],
}


def ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{c}` {t}" for c, t in columns)


def conform(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select exactly these columns, in this order and type."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in columns])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a folder laid out as ``<root>/<name>.parquet``.

    A table small enough to scan as a single task is spread round-robin over
    the session's cores, so the per-row work after it (regexes, JSON parsing)
    runs in parallel too.  Any larger table is read as it lies.
    Filters and column pruning still reach the scan through the repartition.
    """
    return spread(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Spread a table that one task would scan over the session's cores."""
    if df.rdd.getNumPartitions() == 1:
        df = df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def ts_literal(ts: str | datetime) -> Column:
    """A timestamp literal for a run time given as ISO text or a datetime."""
    if isinstance(ts, datetime):
        if ts.tzinfo is None:
            ts = ts.replace(tzinfo=timezone.utc)
        ts = ts.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z"
    return F.to_timestamp(F.lit(ts))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    _, fs, jpath = _hadoop_fs(spark, path)
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    _, fs, jpath = _hadoop_fs(spark, path)
    return fs.getFileStatus(jpath).isDirectory()


def _write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small file in one step: readers find the old text or the new, never none."""
    jvm, fs, jpath = _hadoop_fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(tmp), fs.makeQualified(jpath), how)


def _read_text_file(spark: SparkSession, path: str) -> str | None:
    jvm, fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def commit_tables(root: str, tables: dict[str, DataFrame], appended: dict[str, DataFrame] | None = None,
                  places: dict[str, str] | None = None, spark: SparkSession | None = None) -> str:
    """Write the next version of a group of tables, then switch ``_CURRENT`` to it.

    ``tables`` are replaced, rows in ``appended`` are added to what their table holds, and
    ``places`` name tables that stay where they already lie.  All other tables of the last
    version carry over; none of these is copied, as a version lists the folders of each
    table.  Returns the version's folder.  Readers that go through :func:`read_current` see
    either the old or the new version of every table, never a mix, and earlier versions
    stay readable.
    """
    written = {**tables, **(appended or {})}
    if not written and not places:
        raise ValueError("no tables to commit")
    spark = spark or next(iter(written.values())).sparkSession
    previous = current_version(spark, root)
    folders = version_folders(spark, previous) if previous else {}
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version = f"{root.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:8]}"
    for name, df in written.items():
        df.write.mode("errorifexists").parquet(f"{version}/{name}")
        folders[name] = (folders.get(name, []) if name not in tables else []) + [f"{version}/{name}"]
    folders |= {name: [place] for name, place in (places or {}).items()}
    _write_text_file(spark, f"{version}/_TABLES", json.dumps({"previous": previous, "folders": folders}))
    _write_text_file(spark, f"{root.rstrip('/')}/_CURRENT", version)
    return version


def current_version(spark: SparkSession, root: str) -> str | None:
    text = _read_text_file(spark, f"{root.rstrip('/')}/_CURRENT")
    return text.strip() if text else None


def version_folders(spark: SparkSession, version: str) -> dict[str, list[str]]:
    """The folders that hold each table of a version."""
    return json.loads(_read_text_file(spark, f"{version}/_TABLES"))["folders"]


def versions(spark: SparkSession, root: str) -> list[str]:
    """All versions committed under ``root``, the first one first."""
    found, version = [], current_version(spark, root)
    while version:
        found.append(version)
        version = json.loads(_read_text_file(spark, f"{version}/_TABLES"))["previous"]
    return found[::-1]


def read_version(spark: SparkSession, version: str, name: str) -> DataFrame:
    """One table of a version; FileNotFoundError if the version has no such table."""
    folders = version_folders(spark, version)
    if name not in folders:
        raise FileNotFoundError(f"no table {name} in {version}")
    return spark.read.parquet(*folders[name])


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return read_version(spark, version, name)


def write_state_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically replace a small state file (for example a job's progress marker)."""
    _write_text_file(spark, path, text)


def read_state_file(spark: SparkSession, path: str) -> str | None:
    return _read_text_file(spark, path)
