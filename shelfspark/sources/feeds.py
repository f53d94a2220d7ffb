"""Scans of landed feed data: search responses, page runs, catalog CSV rows and import lines.

Fetchers land raw responses as rows (or files) first; these scans turn them
into one row per item, keeping the run, request and position that later
merges use to order a batch.  Bodies are parsed with explicit schemas or as
VARIANT, never by schema inference.
"""

from __future__ import annotations

import urllib.parse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.functions.text import json_integer, json_string
from shelfspark.session import materialize


def json_elements(body: Column, name: str) -> Column:
    """The elements of the array ``name`` in a JSON object, each as JSON text; NULL without such an array."""
    read = lambda kind: F.from_json(body, f"{name} array<{kind}>").getField(name)
    # Read as text, a JSON string loses its quotes and can't be told from a number; objects don't change.
    exact = F.transform(read("variant"), lambda e: F.coalesce(F.to_json(e), F.lit("null")))
    objects = F.forall(read("string"), lambda e: F.coalesce(e.startswith("{"), F.lit(False)))
    return F.when(objects, read("string")).otherwise(F.coalesce(exact, read("string")))


def latest_response_per_request(pages: DataFrame) -> DataFrame:
    """One response per (run_id, request_no): the one fetched last (copies count once)."""
    latest = pages.groupBy("run_id", "request_no").agg(
        F.max_by(F.struct("mode", "fetched_at", "http_status", "body"), "fetched_at").alias("r")
    )
    return latest.select("run_id", "request_no", "r.mode", "r.fetched_at", "r.http_status", "r.body")


def scan_ebay_pages(pages: DataFrame) -> DataFrame:
    """One row per element of ``itemSummaries`` of the latest response of each request.

    Columns: run_id, mode, request_no, fetched_at, position (0-based), item (JSON text).
    A body without an ``itemSummaries`` array gives no rows, whatever its status.
    """
    latest = latest_response_per_request(pages)
    parsed = latest.withColumn("items", json_elements(F.col("body"), "itemSummaries"))
    return parsed.select(
        "run_id", "mode", "request_no", "fetched_at", F.posexplode("items").alias("position", "item")
    )


def scan_reverb_pages(pages: DataFrame, max_pages: int = 3) -> DataFrame:
    """Listings of each page run, from page 1 up to the run's stopping page.

    Page p is read when p <= max_pages and every earlier page was read, was
    non-empty and announced ``total_pages`` greater than its own number.  An
    absent or empty page ends the run with no rows.  Repeated pages: the last
    fetch wins, then the smallest body.
    """
    candidates = pages.filter((F.col("page") >= 1) & (F.col("page") <= max_pages))
    order_key = F.struct((-F.unix_micros("fetched_at")).alias("t"), F.col("body").alias("b"))
    one = candidates.groupBy("run_id", "page").agg(F.min_by(F.struct("body", "fetched_at"), order_key).alias("r"))
    one = one.select("run_id", "page", "r.body", "r.fetched_at")
    v = F.try_parse_json("body")
    parsed = one.select(
        "run_id",
        "page",
        "fetched_at",
        F.try_variant_get(v, "$.total_pages", "bigint").alias("total_pages"),
        json_elements(F.col("body"), "listings").alias("listings"),
    )
    nonempty = F.coalesce(F.size("listings") > 0, F.lit(False))
    goes_on = nonempty & F.col("total_pages").isNotNull() & (F.col("total_pages") > F.col("page"))
    run = Window.partitionBy("run_id")
    marked = parsed.select(
        "*",
        F.min(F.when(~goes_on, F.col("page"))).over(run).alias("stop_page"),
        F.collect_set("page").over(run).alias("present"),
    )
    first_missing = F.coalesce(
        F.try_element_at(F.filter(F.sequence(F.lit(1), F.lit(max_pages)), lambda p: ~F.array_contains("present", p)), F.lit(1)),
        F.lit(max_pages + 1),
    )
    last_read = F.least(F.coalesce(F.col("stop_page"), F.lit(max_pages)), first_missing - 1)
    read = marked.filter((F.col("page") <= last_read) & nonempty)
    return read.select("run_id", "page", "fetched_at", F.posexplode("listings").alias("position", "listing"))


CATALOG_CELLS = [
    "asin", "title", "category_id", "img_url", "product_url", "price",
    "name", "main_category", "sub_category", "image", "link", "actual_price",
]

# File-name fragments that never hold product rows.
CATEGORY_FILE_MARK = "categories"
SKIPPED_FILE_MARKS = ("products", "Sports Shoes")


def scan_catalog_csv(
    rows: DataFrame,
    rows_per_file: int | None = None,
    skip_marks: tuple[str, ...] = SKIPPED_FILE_MARKS,
) -> DataFrame:
    """Product rows of landed catalog CSV files, every cell as text with NULL as ``""``.

    Category files and files whose names contain a skip mark give no rows; the
    header (line 1) is never a data row.  ``rows_per_file`` keeps only the
    first n lines of each file.
    """
    data = rows.filter(_wanted_file(F.col("file_name"), skip_marks) & (F.col("line_no") > 1))
    if rows_per_file is not None:
        w = Window.partitionBy("file_name").orderBy("line_no")
        data = data.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= rows_per_file).drop("_n")
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in CATALOG_CELLS]
    return data.select("file_name", F.col("line_no").cast("int").alias("line_no"), *cells)


def _wanted_file(name: Column, skip_marks: tuple[str, ...]) -> Column:
    """Whether a file of this name may hold product rows."""
    wanted = ~name.contains(CATEGORY_FILE_MARK)
    for mark in skip_marks:
        wanted = wanted & ~name.contains(mark)
    return wanted


def read_catalog_files(spark: SparkSession, folder: str, skip_marks: tuple[str, ...] = SKIPPED_FILE_MARKS) -> DataFrame:
    """Product records of a folder of catalog CSV files: ``file_name``, ``record_no`` and the cells as text.

    Columns are found by the names in each file's first record, in any order; absent
    columns and empty cells give ``""``.  Quoted cells may span lines.  A file that is
    valid UTF-8 is read as such, any other as Latin-1.
    """
    # Spark gives names as in a URL.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.text(folder).where(_wanted_file(name, skip_marks))
    files = lines.groupBy(F.col("_metadata.file_path").alias("path")).agg(
        F.bool_and(F.is_valid_utf8("value")).alias("utf8"), F.max(F.regexp_count("value", F.lit(","))).alias("commas")).collect()
    # Cells beyond the names in the first record have no column.
    width = max((f.commas + 1 for f in files), default=0)
    parts = []
    for encoding, utf8 in (("UTF-8", True), ("ISO-8859-1", False)):
        paths = [urllib.parse.unquote(f.path) for f in files if f.utf8 == utf8]
        if paths:
            parts.append(
                spark.read.schema(", ".join(f"c{i} string" for i in range(width)))
                .options(header=False, escape='"', multiLine=True, encoding=encoding, lineSep="\n").csv(paths)
                .select(name.alias("file_name"), F.monotonically_increasing_id().alias("at"), F.array(*[f"c{i}" for i in range(width)]).alias("cells")))
    if not parts:
        return spark.createDataFrame([], "file_name string, record_no int, " + ", ".join(f"{c} string" for c in CATALOG_CELLS))
    found = []
    for part in map(materialize, parts):
        # A file's records lie in one task, so they are numbered without gaps.
        heads = part.groupBy("file_name").agg(F.min("at").alias("first"), F.min_by("cells", "at").alias("names"))
        cell = lambda c: F.coalesce(F.get("cells", (F.array_position("names", F.lit(c)) - 1).cast("int")), F.lit("")).alias(c)
        found.append(part.join(heads, "file_name").where(F.col("at") > F.col("first")).select(
            "file_name", (F.col("at") - F.col("first")).cast("int").alias("record_no"), *map(cell, CATALOG_CELLS)))
    return found[0] if len(found) == 1 else found[0].unionByName(found[1])


JSON_TEXT_FIELDS = [
    "marketplace_code", "source_item_id", "title", "brand", "condition", "currency",
    "image_url", "seller_url", "size", "color", "category",
]


def scan_json_items(imports: DataFrame) -> DataFrame:
    """Typed listing fields of each import line, keeping the line as ``raw``.

    Text fields take the member only when it is a JSON string; ``price_cents``
    takes a JSON integer or a text of ASCII digits with an optional leading
    ``-``.  A line that is not a JSON object gives all fields NULL.
    """
    v = F.try_parse_json("item")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    with_v = imports.select("batch_id", "position", "received_at", "item", F.when(is_object, v).alias("v"))
    vc = F.col("v")
    price_text = json_string(vc, "$.price_cents")
    price = F.coalesce(
        json_integer(vc, "$.price_cents"),
        F.when(price_text.rlike(r"^-?[0-9]+\z"), price_text.try_cast("bigint")),
    )
    fields = [json_string(vc, f"$.{f}").alias(f) for f in JSON_TEXT_FIELDS]
    out = with_v.select(
        "batch_id", "position", "received_at", *fields[:5], price.alias("price_cents"), *fields[5:],
        F.col("item").alias("raw"),
    )
    return out.select(
        "batch_id", "position", "received_at", "marketplace_code", "source_item_id", "title", "brand",
        "condition", "price_cents", "currency", "image_url", "seller_url", "size", "color", "category", "raw",
    )
