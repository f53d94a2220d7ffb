"""Drop lines that follow a template seen in an earlier document.

Lines are parsed down a tree of fixed depth, as log lines are: first by their
number of words, then by their leading words.  Words with digits are variable fields
wherever they stand, but a line of nothing else has no template and only equals its
exact copies.  The rest of a longer line is cut into five parts, and each
leaf has five templates, with another part left open.  Lines that share a template
thus agree in about four fifths of their words or more.

Names and other fields without digits show in the counts of a leaf: a word that fewer
different lines of the leaf have in its place than the line's commonest words is a
field.  The commonest words, three quarters of the line or more, make its template.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.texts import NO_ID, find_words, flat_lists, free_names, mix, slices, text_tags
from shelfspark.session import materialize, ship_package

LEADING_WORDS = 2
PARTS = 5
# Lines with fewer words have one template, with no part left open.
OPEN_FROM = 10
# Share of the words without digits that a template found by counting keeps.
FIXED_SHARE = 0.75
# Leaves are marked in a map of so many bits before their words are counted.
LEAF_BITS = 1 << 26
# Bits that Spark's bitmap functions put in one map.
_MAP_BITS = 1 << 15
_FIELD = np.uint64(0x5DEECE66D5DEECE6)
_PLACE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class _Lines:
    """All lines with words: names of their words, without those of fields, and where each line stands."""

    names: np.ndarray
    fixed: np.ndarray
    place: np.ndarray
    index: np.ndarray
    part: np.ndarray
    first: np.ndarray
    count: np.ndarray
    left: np.ndarray
    row: np.ndarray
    number: np.ndarray


def _find_lines(words) -> _Lines:
    data, starts = words.data, words.starts
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57), dtype=np.int32)])
    fixed = digits[words.ends] == digits[starts]
    breaks = np.flatnonzero(data == 10)
    # Lines of all texts get numbers that rise by one at a break and at the start of a text.
    line = np.searchsorted(breaks, starts) + words.rows
    first = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]]))
    count = np.diff(np.append(first, len(line)))
    place = np.arange(len(line)) - np.repeat(first, count)
    rest = np.repeat(np.maximum(count - LEADING_WORDS, 1), count)
    part = np.where(place < LEADING_WORDS, 0, 1 + (place - LEADING_WORDS) * PARTS // rest)
    index = np.repeat(np.arange(len(first)), count)
    # Fixed words of each line, by part.
    left = np.bincount(index * (PARTS + 1) + part, fixed, len(first) * (PARTS + 1)).reshape(-1, PARTS + 1)
    names = np.where(fixed | (left.sum(1) == 0)[index], words.names, _FIELD)
    row = words.rows[first]
    number = line[first] - row - np.searchsorted(breaks, words.offsets[row])
    return _Lines(mix(names + place.astype(np.uint64) * _PLACE), fixed, place, index, part, first, count, left, row, number)


def _templates(words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template names of all lines with words: name, text and line number in it."""
    none = np.zeros(0, np.int64)
    if not len(words.starts):
        return none.astype(np.uint64), none, none
    x = _find_lines(words)
    sums = np.zeros((len(x.first), PARTS + 1), np.uint64)
    cut = np.flatnonzero(np.concatenate([[True], (x.part[1:] != x.part[:-1]) | (x.index[1:] != x.index[:-1])]))
    sums[x.index[cut], x.part[cut]] = np.add.reduceat(x.names, cut)
    whole = sums.sum(1) + mix(x.count.astype(np.uint64))
    fixed = x.left.sum(1)
    long = (x.count >= OPEN_FROM) & (fixed > 0)
    short = np.flatnonzero(~long)
    # A part stays closed if it has all fixed words of its line.
    open_line, open_part = np.nonzero(long[:, None] & (x.left[:, 1:] < fixed[:, None]))
    opened = mix(whole[open_line] - sums[open_line, open_part + 1] + (open_part + 1).astype(np.uint64))
    lines = np.concatenate([short, open_line])
    return np.concatenate([mix(whole[short]), opened]), x.row[lines], x.number[lines]


def _leaves(words):
    """All lines, which of them may have a field without digits, and of each its leaf, its name and how many later words stay fixed."""
    x = _find_lines(words)
    leading = np.where(x.place < LEADING_WORDS, x.names, np.uint64(0))
    leaf = mix(np.add.reduceat(leading, x.first) + mix(x.count.astype(np.uint64)))
    name = mix(leaf + np.add.reduceat(x.names, x.first))
    # Leading words are the same in the whole leaf, so only later ones are counted.
    fixed = x.left.sum(1).astype(np.int64)
    later = fixed - x.left[:, 0].astype(np.int64)
    need = np.ceil(fixed * FIXED_SHARE).astype(np.int64) - (fixed - later)
    return x, np.flatnonzero(need < later), leaf, name, need


def _name_lines(batches):
    for batch in slices(batches):
        words = find_words(batch["text"])
        if len(words.starts):
            x, some, leaf, name, _ = _leaves(words)
            place = x.number[some] + text_tags(words)[x.row[some]]
            columns = [pa.array(leaf[some].view(np.int64)), pa.array(name[some].view(np.int64)), batch["id"].take(pa.array(x.row[some]))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(place)], ["leaf", "line", "id", "place"])


def _varied_leaves(lines: DataFrame) -> np.ndarray:
    """A map of bits, set for each leaf with different lines, and for the few others that share its bit."""
    bit = F.pmod("leaf", F.lit(LEAF_BITS))
    maps = (
        lines.groupBy("leaf").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low < high")
        .groupBy(F.floor(bit / _MAP_BITS).alias("part")).agg(F.bitmap_construct_agg(bit % _MAP_BITS).alias("bits"))
    )
    out = np.zeros((LEAF_BITS // _MAP_BITS, _MAP_BITS // 8), np.uint8)
    for part, bits in maps.collect():
        out[part] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def _counted_templates(texts: DataFrame) -> DataFrame:
    """Templates of lines whose leaf has different lines, by counts of its words: template, id and place."""
    lines = materialize(texts.mapInArrow(_name_lines, "leaf long, line long, id long, place long"))
    varied = texts.sparkSession.sparkContext.broadcast(_varied_leaves(lines))

    def later_words(batches):
        for batch in slices(batches):
            words = find_words(batch["text"])
            if not len(words.starts):
                continue
            x, some, leaf, name, need = _leaves(words)
            bit = leaf[some].view(np.int64) % LEAF_BITS
            some = some[varied.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 > 0]
            taken = np.zeros(len(x.first), bool)
            taken[some] = True
            counted = np.flatnonzero(taken[x.index] & x.fixed & (x.place >= LEADING_WORDS))
            # Words have other names in other leaves.
            names = mix(x.names[counted] + leaf[x.index[counted]]).view(np.int64)
            ends = np.cumsum(np.bincount(x.index[counted], minlength=len(x.first))[some])
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(names))
            yield pa.RecordBatch.from_arrays([pa.array(name[some].view(np.int64)), pa.array(need[some]), lists], ["line", "need", "words"])

    # A line that many documents hold counts once.
    different = materialize(
        texts.select("text").mapInArrow(later_words, "line long, need long, words array<long>").dropDuplicates(["line"])
    )
    words = different.select("line", "need", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n")).where("n > 1")
    least = F.get("words.n", F.col("need").cast("int") - 1)
    fixed = F.transform(F.filter("words", lambda w: w["n"] >= F.col("least")), lambda w: w["word"])
    found = (
        words.join(counts, "word").groupBy("line", "need")
        .agg(F.sort_array(F.collect_list(F.struct("n", "word")), asc=False).alias("words"))
        .where(F.size("words") >= F.col("need")).withColumn("least", least)
        .select("line", F.xxhash64(F.array_sort(fixed)).alias("template"))
    )
    return materialize(lines.join(found, "line").select("template", "id", "place"))


def _parse(batches):
    for batch in slices(batches):
        words = find_words(batch["text"])
        name, row, number = _templates(words)
        place = number + text_tags(words)[row]
        yield pa.RecordBatch.from_arrays(
            [pa.array(name.view(np.int64)), batch["id"].take(pa.array(row)), pa.array(place)], ["template", "id", "place"]
        )


def drop_recurring_lines(documents: DataFrame) -> DataFrame:
    """Drop each line whose template also occurs in a document with a smaller ``doc_id``.

    The document with the smallest id keeps its lines, so nothing is lost to the corpus.
    Needs ``doc_id`` and ``text``.  Returns all columns, with the kept lines as ``text``,
    and ``n_lines`` and ``n_dropped``, for every row; columns of these names are replaced.

    Lines without words are never dropped.  Null texts stay null and have no lines.  A
    null id counts as the largest.  Rows that share an id are parts of one document.
    """
    ship_package(documents.sparkSession)
    kept = [c for c in documents.columns if c.lower() not in ("n_lines", "n_dropped")]
    key, gone_places = free_names(documents, "id", "places")
    texts = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias(key), *kept)
    named = texts.select(F.col(key).alias("id"), "text")
    lines = named.mapInArrow(_parse, "template long, id long, place long").unionByName(_counted_templates(named))
    recurring = (
        lines.groupBy("template").agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where("first < last").select("template", "first")
    )
    dropped = (
        lines.join(recurring, "template").where("id > first")
        .groupBy(F.col("id").alias(key)).agg(F.collect_set("place").alias(gone_places))
    )
    schema = texts.select(*kept, F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")).schema

    def keep(batches):
        for batch in slices(batches):
            tags = text_tags(find_words(batch["text"]))
            places, row = flat_lists(batch[gone_places])
            numbers = places - tags[row]
            # Places of another text under the same id have other upper bits.
            own = (numbers >= 0) & (numbers < 1 << 36)
            gone = [set() for _ in range(batch.num_rows)]
            for i, number in zip(row[own].tolist(), numbers[own].tolist(), strict=True):
                gone[i].add(number)
            out, counts = [], []
            for text, drop in zip(batch["text"].to_pylist(), gone, strict=True):
                parts = text.split("\n") if text else []
                out.append("\n".join(line for n, line in enumerate(parts) if n not in drop) if drop else text)
                counts.append(len(parts))
            columns = [pa.array(out, pa.string()) if c == "text" else batch[c] for c in kept]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(counts, pa.int64()), pa.array([len(x) for x in gone], pa.int64())], [*kept, "n_lines", "n_dropped"]
            )

    return texts.join(dropped.hint("shuffle_hash"), key, "left").select(*kept, gone_places).mapInArrow(keep, schema)
