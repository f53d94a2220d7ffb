"""Score documents for toxicity with boosted trees over dense features of their text.

A lexicon of insulting words and word beginnings is learnt from labelled documents.
The trees see how densely a text uses it and how close to words like "you", besides
the shares of capitals, punctuation and disguised spellings.  An isotonic fit on
labelled documents kept apart turns their output into the chance of a toxic document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.texts import mix, slices, text_bytes
from shelfspark.session import materialize, ship_package

# Labelled documents that lexicon, trees and calibration are fitted on at most.
SAMPLE_ROWS = 20_000
FLAG_FROM = 0.7
TREES = 15
DEPTH = 3
# Parts of the sample: a document is described by the lexicon of the other parts. The last one calibrates.
FOLDS = 4
# A word enters the lexicon if so many toxic texts hold it, and so many standard deviations more than by chance.
LEAST_TEXTS = 3
LEAST_EXCESS = 2.5
STRONG_EXCESS = 5.0
# Words between an insult and a word for "you" at most.
NEAR_WORDS = 5
# Bytes of the word beginnings that the lexicon knows beside whole words.
STEMS = (4, 5, 6, 7)

YOU = "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes vosotros".split()
# Digits and signs that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

_rng = np.random.Generator(np.random.PCG64(40_127))
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PLAIN = _LOWER.copy()
for _sign, _letter in DISGUISES.items():
    _PLAIN[ord(_sign)] = ord(_letter)
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_IN_WORD = _LETTER.copy()
_IN_WORD[[ord(c) for c in DISGUISES]] = True


@dataclass
class Terms:
    """Words of several texts: the text of each word, and the names of its beginnings and of the whole word."""

    rows: np.ndarray
    names: np.ndarray
    disguised: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def find_terms(column: pa.Array) -> Terms:
    """Name each run of letters, ignoring case and undoing simple disguises; null texts have none.

    A word shorter than a beginning has the name 0 there.
    """
    data, offsets = text_bytes(column)
    plain = _PLAIN[data]
    # Capitals of the Latin-1 letters: second byte 80 to 9E after C3.
    plain[1:] += ((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)).astype(np.uint8) * np.uint8(32)
    inside = _IN_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    rows = np.searchsorted(offsets, starts, side="right") - 1
    # The sums over a word's first bytes name its beginnings.
    place = np.arange(len(data), dtype=np.uint64)
    place[starts[0] if len(starts) else 0 :] -= np.repeat(starts, np.diff(np.append(starts, len(data)))).astype(np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[plain] * (place * _STEP + np.uint64(1)), dtype=np.uint64)])
    length = ends - starts
    names = np.zeros((len(starts), len(STEMS) + 1), np.uint64)
    for i, size in enumerate(STEMS):
        long = length > size
        names[long, i] = mix(sums[starts[long] + size] - sums[starts[long]] + np.uint64(size))
    names[:, -1] = mix(sums[ends] - sums[starts])
    letters = np.concatenate([[0], np.cumsum(_LETTER[data])])
    held = letters[ends] - letters[starts]
    return Terms(rows, names.view(np.int64), (held > 0) & (held < length), data, offsets)


@dataclass
class Lexicon:
    """Sorted names of insulting terms, and how much they exceed chance: a column for each part left out, then overall."""

    names: np.ndarray
    excess: np.ndarray

    def look_up(self, terms: Terms, folds: np.ndarray) -> np.ndarray:
        """Largest excess of each word's beginnings and of the whole word; 0 for unknown ones."""
        found = np.zeros(len(terms.rows))
        if len(self.names):
            for names in terms.names.T:
                at = np.minimum(np.searchsorted(self.names, names), len(self.names) - 1)
                hit = np.flatnonzero(self.names[at] == names)
                found[hit] = np.maximum(found[hit], self.excess[at[hit], folds[terms.rows[hit]]])
        return found


def text_features(column: pa.Array, folds: np.ndarray, lexicon: Lexicon) -> np.ndarray:
    """Dense features of each whole text: one row per text."""
    terms = find_terms(column)
    size, rows = len(column), terms.rows
    excess = lexicon.look_up(terms, folds)
    words = np.maximum(np.bincount(rows, minlength=size), 1)
    count = lambda mask: np.bincount(rows[mask], minlength=size).astype(float)
    known, strong = excess >= LEAST_EXCESS, excess >= STRONG_EXCESS
    # The three most insulting words of each text.
    hits = np.flatnonzero(known)
    hits = hits[np.lexsort((-excess[hits], rows[hits]))]
    rank = np.arange(len(hits)) - np.searchsorted(rows[hits], rows[hits])
    top = np.zeros((size, 3))
    top[rows[hits[rank < 3]], rank[rank < 3]] = excess[hits[rank < 3]]
    yours = np.flatnonzero(np.isin(terms.names[:, -1], _YOU_NAMES))
    near = np.zeros(len(rows), bool)
    if len(yours):
        at = np.flatnonzero(known)
        for other in (np.searchsorted(yours, at), np.searchsorted(yours, at) - 1):
            you = yours[np.clip(other, 0, len(yours) - 1)]
            near[at] |= (np.abs(you - at) <= NEAR_WORDS) & (rows[you] == rows[at])
    letters = np.maximum(_per_text(_LETTER[terms.data], terms.offsets), 1)
    capitals = (terms.data >= 65) & (terms.data <= 90)
    return np.column_stack([
        count(known), count(strong), count(known) / words, count(strong) / words, top, count(near),
        _per_text(capitals, terms.offsets) / letters,
        _per_text((terms.data == 33) | (terms.data == 63), terms.offsets) / words,
        _per_text(_SIGNS[terms.data], terms.offsets) / words,
        count(terms.disguised) / words, count(terms.disguised & known), np.log1p(words),
    ])


_SIGNS = np.zeros(256, bool)
_SIGNS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_YOU_NAMES = find_terms(pa.array(YOU)).names[:, -1]


def _per_text(hit: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(hit, dtype=np.int64)])[offsets])


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``text``, ``label`` and ``fold`` of at most ``SAMPLE_ROWS`` labelled documents, chosen by a hash of their id.

    Ids with null or contradicting labels are left out.  Equal texts count once, so a
    much copied document weighs no more than others; those with different labels are left out.
    """
    agreed = (
        labels.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min(label).cast("double").alias("label"), F.max(label).cast("double").alias("other"), F.count_if(F.col(label).isNull()).alias("open"))
        .where("label = other and open = 0").select("doc_id", "label")
    )
    chosen = materialize(agreed.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    key = F.sha2("text", 256)
    same = Window.partitionBy(key)
    found = texts.join(F.broadcast(chosen), "doc_id").select(
        "text", "label", F.min("label").over(same).alias("low"), F.max("label").over(same).alias("high"),
        F.row_number().over(same.orderBy("doc_id")).alias("copy"), F.pmod(F.xxhash64(key), F.lit(FOLDS)).cast("int").alias("fold"),
    )
    return materialize(found.where("copy = 1 and low = high").select("text", "label", "fold"))


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Find words and word beginnings that more toxic texts hold than chance explains."""

    def run(batches):
        for batch in slices(batches):
            terms = find_terms(batch["text"])
            pairs = np.column_stack([np.repeat(terms.rows, len(STEMS) + 1), terms.names.ravel()])
            pairs = np.unique(pairs[pairs[:, 1] != 0], axis=0)
            group = batch["fold"].to_numpy() * 2 + (batch["label"].to_numpy() > 0)
            counted, texts = np.unique(np.column_stack([group[pairs[:, 0]], pairs[:, 1]]), axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(counted[:, 1]), pa.array(counted[:, 0].astype(np.int32)), pa.array(texts)], ["term", "part", "texts"]
            )

    sizes = np.zeros(2 * FOLDS)
    for row in sample.groupBy((F.col("fold") * 2 + F.col("label")).cast("int").alias("part")).count().collect():
        sizes[row["part"]] = row["count"]
    in_part = [F.sum(F.when(F.col("part") == p, F.col("texts")).otherwise(0)).alias(f"part{p}") for p in range(2 * FOLDS)]
    toxic = sum(F.col(f"part{p}") for p in range(1, 2 * FOLDS, 2))
    everything = sum(F.col(f"part{p}") for p in range(2 * FOLDS))
    share = float(sizes[1::2].sum() / max(sizes.sum(), 1))
    excess = (toxic - everything * share) / F.sqrt(everything * share + 0.1)
    counts = (
        sample.mapInArrow(run, "term long, part int, texts long").groupBy("term").agg(*in_part)
        .where((toxic >= LEAST_TEXTS) & (excess >= LEAST_EXCESS)).orderBy("term").toArrow()
    )
    parts = np.column_stack([counts[f"part{p}"].to_numpy() for p in range(2 * FOLDS)]).reshape(-1, FOLDS, 2)
    # Counts without each part, and over all parts.
    rest = np.concatenate([parts.sum(1, keepdims=True) - parts, parts.sum(1, keepdims=True)], axis=1)
    expected = rest.sum(2) * share
    return Lexicon(counts["term"].to_numpy(), (rest[:, :, 1] - expected) / np.sqrt(expected + 0.1))


def _described(texts: DataFrame, lexicon: Lexicon, kept: str) -> DataFrame:
    """Column ``kept`` and ``features`` of every row; without a column ``fold`` the whole lexicon counts."""
    ship_package(texts.sparkSession)
    kind = texts.schema[kept].dataType.simpleString()

    def run(batches):
        for batch in slices(batches):
            folds = batch["fold"].to_numpy() if "fold" in batch.schema.names else np.full(batch.num_rows, FOLDS)
            values = text_features(batch["text"], folds, lexicon)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.float64()))
            columns = [batch[kept], lists] + ([batch["fold"]] if "fold" in batch.schema.names else [])
            yield pa.RecordBatch.from_arrays(columns, [kept, "features"] + ["fold"] * (len(columns) - 2))

    fold = ", fold int" if "fold" in texts.columns else ""
    described = texts.mapInArrow(run, f"{kept} {kind}, features array<double>{fold}")
    return described.withColumn("features", array_to_vector("features"))


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and score every document: ``doc_id`` and ``score``.

    Needs ``doc_id`` and ``text``; other columns never enter a score.  Null and empty
    texts are scored as texts without words.  Repeated rows get equal scores.  If the
    labelled documents are all of one kind, every score is 0 or 1 accordingly; without
    any it is 0.5.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sample = labelled_sample(documents, labels, "toxic")
    kinds = {(r.label, r.last) for r in sample.select("label", (F.col("fold") == FOLDS - 1).alias("last")).distinct().collect()}
    seen = {label for label, _ in kinds}
    if len(seen) < 2:
        return texts.select("doc_id", F.lit(seen.pop() if seen else 0.5).alias("score"))
    lexicon = learn_lexicon(sample)
    known = materialize(_described(sample, lexicon, "label"))
    # With very few labels one part may hold a single kind: then all parts serve both purposes.
    both = len(kinds) == 4
    fitted, apart = (known.where(F.col("fold") < FOLDS - 1), known.where(F.col("fold") == FOLDS - 1)) if both else (known, known)
    trees = GBTClassifier(
        featuresCol="features", labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=1, checkpointInterval=-1, minInstancesPerNode=3,
    ).fit(fitted)
    trees.setProbabilityCol("_chances").setPredictionCol("_kind").setRawPredictionCol("_raw")
    guess = lambda rows: trees.transform(rows).withColumn("_guess", vector_to_array("_chances")[1])
    steps = IsotonicRegression(featuresCol="_guess", labelCol="label", predictionCol="score").fit(guess(apart))
    return steps.transform(guess(_described(texts, lexicon, "doc_id"))).select("doc_id", "score")
