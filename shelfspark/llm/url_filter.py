"""Judge URLs by block and allow rules, and all others by boosted trees.

A rule names a host, with all its subdomains, and the start of a path.  URLs that a
rule judges are also the labelled examples for gradient-boosted trees over lexical
features, which judge the rest.  All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.util import small_side
from shelfspark.session import materialize

# Verdict of each rule, written as host and start of the path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Different judged URLs that the trees are trained on at most.
SAMPLE_ROWS = 20_000
# Added to the sample from a verdict that it lacks, at most.
RARE_ROWS = 200
TREES = 10
DEPTH = 3
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = [
    "_length", "_host_length", "_depth", "_labels", "_digits", "_hyphens", "_parameters", "_entropy", "_secure", "_ending", "_suffix_share",
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty without ``://`` or for null."""
    part = lambda n: F.coalesce(F.regexp_extract(url, _PARTS, n), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def rule_for(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that fits, or null."""
    choices = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        choices.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*choices, F.lit(None).cast("string"))


def _suffix() -> Column:
    return F.substring_index("host", ".", -2)


def _lexical(urls: DataFrame) -> DataFrame:
    """Add lexical features and ``_suffix``, the last two labels of the host."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    count = lambda pattern: F.regexp_count(url, F.lit(pattern)).cast("double")
    share = lambda c: (size - F.length(F.replace(url, c, F.lit("")))) / size
    entropy = F.aggregate(
        F.array_distinct(F.split(url, "")), F.lit(0.0),
        lambda total, c: total - F.when((c != "") & (share(c) > 0), share(c) * F.log2(share(c))).otherwise(0.0),
    )
    return urls.withColumns({
        "_length": F.log1p(F.length(url)), "_host_length": F.length("host").cast("double"),
        "_depth": F.regexp_count("path", F.lit("/")).cast("double"), "_labels": F.regexp_count("host", F.lit("[.]")).cast("double"),
        "_digits": count("[0-9]") / size, "_hyphens": count("-") / size, "_parameters": count("[?&][^=&#]*="),
        "_entropy": entropy, "_secure": url.startswith("https:").cast("double"), "_ending": F.col("path").rlike("[.][A-Za-z0-9]+$").cast("double"),
        "_suffix": _suffix(),
    })


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``, block or allow.

    Needs a column ``url``, which may be null; columns of those four names are replaced.
    The trees learn from about ``SAMPLE_ROWS`` different URLs that a rule judges, chosen by
    a hash, and know of each host suffix which share of all its judged pages is blocked.  If
    all judged pages have one verdict, so do the others; if there are none, the others are allowed.
    """
    host, path = host_and_path(F.col("url"))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = pages.select(*kept, host.alias("host"), path.alias("path"))
    judged = judged.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    blocks = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "block"])
    labelled = judged.where("rule is not null").select("url", "host", blocks.cast("double").alias("label"))
    totals = materialize(
        labelled.groupBy(_suffix().alias("_suffix")).agg(F.count("*").alias("pages"), F.sum("label").alias("blocked"))
    )
    counts = totals.agg(F.sum("pages"), F.sum("blocked")).first()
    by_rule = F.when(blocks, "block").when(F.col("rule").isNotNull(), "allow")
    if not counts[0] or counts[1] in (0, counts[0]):
        other = "block" if counts[0] and counts[1] else "allow"
        return judged.withColumn("verdict", F.coalesce(by_rule, F.lit(other)))
    mean = counts[1] / counts[0]
    suffixes = small_side(totals.select("_suffix", ((F.col("blocked") + mean * 5) / (F.col("pages") + 5)).alias("_suffix_share")))
    different = labelled.select("url", "label").distinct()
    first = lambda urls, n: urls.orderBy(F.xxhash64("url"), "url").limit(n)
    sample = materialize(first(different, SAMPLE_ROWS))
    seen = {r.label for r in sample.select("label").distinct().collect()}
    for label in {0.0, 1.0} - seen:
        sample = sample.unionByName(first(different.where(F.col("label") == label), RARE_ROWS))
    known = _lexical(sample.withColumns({"host": host, "path": path}))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_features", handleInvalid="keep")
    featured = lambda urls: assembler.transform(
        urls.join(suffixes, "_suffix", "left").withColumn("_suffix_share", F.coalesce("_suffix_share", F.lit(mean)))
    )
    trees = GBTClassifier(
        featuresCol="_features", labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=1, checkpointInterval=-1,
    ).fit(materialize(featured(known)))
    trees.setProbabilityCol("_chances").setPredictionCol("_blocked").setRawPredictionCol("_raw")
    blocked = vector_to_array("_chances")[1] >= 0.5
    scored = trees.transform(featured(_lexical(judged)))
    return scored.withColumn("verdict", F.coalesce(by_rule, F.when(blocked, "block").otherwise("allow"))).select(
        *kept, "host", "path", "rule", "verdict"
    )
