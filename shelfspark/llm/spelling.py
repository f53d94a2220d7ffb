"""Group words with their spelling variants: frequent words, and rare ones a letter away.

Two words that differ by one letter agree in one half, and the letters of their other
halves, taken as multisets, differ in two places at most.  So each word gets exact
signatures: one half as it is, and the letters of the other in order with one of them left
out.  Words that share a signature are joined and compared.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.session import materialize, ship_package

WORD = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 7
LEAST_COUNT = 2
# How much more frequent a word's usual form must be.
FORM_FACTOR = 10
# Different words that a task counts before it passes them on.
_HELD_WORDS = 200_000


def count_words(documents: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``word`` and ``n``, its number in all texts, for each run of so many letters; A-Z count as a-z."""
    ship_package(documents.sparkSession)

    def run(batches):
        find, held = re.compile(WORD.replace("+", f"{{{least_letters},}}")).findall, Counter()
        for batch in batches:
            for text in batch["text"]:
                # Lower-casing bytes leaves letters beyond ASCII as they are.
                held.update(find((text.as_py() or "").encode().lower().decode()))
                if len(held) > _HELD_WORDS:
                    yield _counts(held)
                    held = Counter()
        yield _counts(held)

    found = documents.select(F.col("text").cast("string")).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _counts(held: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])


def _one_less(letters: str) -> list[str]:
    """The letters in order, each time without one of them."""
    letters = "".join(sorted(letters))
    return [letters[:i] + letters[i + 1 :] for i in range(len(letters)) if not i or letters[i] != letters[i - 1]]


def signatures(word: str) -> list[tuple[str, str]]:
    """Signatures of a word, each with the role it plays there.

    Words of equal length meet as ``same``; a ``short`` word meets ``long`` ones, which
    have one letter more.  ``<`` marks an equal beginning and ``>`` an equal end.
    """
    half, less = len(word) // 2, (len(word) - 1) // 2
    start, end = word[:half], word[half:]
    out = [("same", f"={start}<{rest}") for rest in _one_less(end)]
    out += [("same", f"={rest}>{end}") for rest in _one_less(start)]
    out += [("short", f"{start}<{''.join(sorted(end))}"), ("short", f"{''.join(sorted(start))}>{end}")]
    out += [("long", f"{word[:less]}<{rest}") for rest in _one_less(word[less:])]
    out += [("long", f"{rest}>{word[less + 1:]}") for rest in _one_less(word[: less + 1])]
    return out


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of words, with ``n_a`` and ``n_b``, that differ by one letter; each pair comes once."""
    ship_package(words.sparkSession)

    def run(batches):
        for batch in batches:
            signed = [(i, role, key) for i, word in enumerate(batch["word"].to_pylist()) for role, key in signatures(word)]
            at, roles, keys = zip(*signed, strict=True) if signed else ([], [], [])
            rows = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.string()), pa.array(roles, pa.string()), batch["word"].take(rows), batch["n"].take(rows)],
                ["key", "role", "word", "n"],
            )

    signed = words.select("word", "n").mapInArrow(run, "key string, role string, word string, n long").select(
        F.xxhash64("key").alias("key"), F.col("key").contains(">").alias("by_end"), "role", "word", "n")
    a, b = signed.alias("a"), signed.alias("b")
    col = lambda side, name: F.col(f"{side}.{name}")
    half = F.floor(F.length(col("a", "word")) / 2).cast("int")
    equal_start = F.substring(col("a", "word"), F.lit(1), half) == F.substring(col("b", "word"), F.lit(1), half)
    same = (col("a", "role") == "same") & (col("b", "role") == "same") & (col("a", "word") < col("b", "word"))
    # An added letter may leave both halves equal; the equal beginning then counts.
    longer = (col("a", "role") == "short") & (col("b", "role") == "long") & ~(col("a", "by_end") & equal_start)
    return a.join(b, (col("a", "key") == col("b", "key")) & (same | longer)).where(
        F.levenshtein(col("a", "word"), col("b", "word"), 1) == 1
    ).select(col("a", "word").alias("a"), col("a", "n").alias("n_a"), col("b", "word").alias("b"), col("b", "n").alias("n_b"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from it by following ``form``.

    Each form is more frequent than the word before, so there are no circles; each round
    doubles the steps taken.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Words of at least 7 letters that occur twice or more, with the usual form of each.

    Needs ``text``; null and empty texts have no words, and repeated rows count again.
    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.  ``form`` is the
    most frequent word one letter away, if it is at least ten times as frequent; of equally
    frequent ones the first in code-point order counts.  ``root`` follows forms to the last.
    """
    words = materialize(count_words(documents).where(F.col("n") >= LEAST_COUNT))
    pairs = near_words(words)
    each = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")),
    )).alias("x")).select("x.*")
    best = each.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    found = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                                    F.col("best.near").alias("near"), (-F.col("best.col1")).alias("near_n"))
    usual = F.col("near_n") >= FORM_FACTOR * F.col("n")
    found = materialize(found.select("word", "n", "n_near", F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n")))
    roots = _last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
