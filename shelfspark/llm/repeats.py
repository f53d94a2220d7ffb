"""Remove passages that already occur earlier in a corpus, found by recompression.

Words are named by 64-bit values.  Recompression then shortens every text in
rounds: runs of one word get a common name first, and in each round after it
every pair whose left name falls in one half of the names and whose right name
in the other half becomes one symbol.  A name is a function of what it stands
for, so all tasks give equal passages the same inner symbols without sharing a
dictionary.

The symbols of an early round tell which text can repeat at all.  Each depends on
a known stretch of words; where a symbol occurs only once in the corpus, no window
of words that holds its stretch can repeat.  Many rounds later a symbol stands for
a long passage; where an earlier document has it too, all of its words repeat.
Only windows that neither settles are compared, each by 96 bits of its whole word
sequence.  A window occurs no more often than any symbol in it, so most windows are
known to be rare and meet in one place.  The others are spread over many places by
document first, and only the earliest of each place meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.texts import NO_ID, Words, find_words, flat_lists, mix, slices, text_tags
from shelfspark.session import materialize, ship_package

WINDOW = 20
ROUNDS = 3
# After so many rounds a symbol stands for some hundred words.
LONG_ROUNDS = 20
# A symbol that occurs more often may belong to windows too frequent for one task.
COMMON = 4096
# Places over which equal windows of that kind are spread.
SPREAD = 4096
_CHECK_BITS = 32
_SPAN_BITS = 28
_FAR = 1 << 40


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(3) + right)


def _symbols(names: np.ndarray, rows: np.ndarray, rounds: int):
    """Symbols after some rounds: name, first word, the stretch that each depends on, and two masks.

    The masks tell which were named in the last round, and which are the last of their text.
    """
    cut = np.concatenate([[True], (names[1:] != names[:-1]) | (rows[1:] != rows[:-1])])
    firsts = np.flatnonzero(cut)
    lengths = np.diff(np.append(firsts, len(names)))
    row = rows[firsts]
    name = np.where(lengths > 1, _joined(names[firsts], lengths.astype(np.uint64)), names[firsts])
    opens = np.concatenate([[True], row[1:] != row[:-1]])
    closes = np.append(opens[1:], True)
    # A run ends where its neighbours differ, so it depends on one word to either side.
    low = np.where(opens, -_FAR, firsts - 1)
    high = np.where(closes, _FAR, firsts + lengths + 1)
    for turn in range(1, rounds + 1):
        left = (name >> np.uint64(turn)) & np.uint64(1) == 0
        head = np.flatnonzero(left[:-1] & ~left[1:] & ~closes[:-1])
        # A symbol left alone depends on the neighbour that it could have joined.
        new_low = np.where(left | opens, low, np.minimum(low, np.append(0, low[:-1])))
        new_low[opens & ~left] = -_FAR
        new_high = np.where(~left | closes, high, np.maximum(high, np.append(high[1:], 0)))
        new_high[closes & left] = _FAR
        new_low[head] = np.minimum(low[head], low[head + 1])
        new_high[head] = np.maximum(high[head], high[head + 1])
        name[head] = _joined(name[head], name[head + 1])
        closes[head] = closes[head + 1]
        paired, kept = np.zeros(len(name), bool), np.ones(len(name), bool)
        paired[head], kept[head + 1] = True, False
        name, low, high, opens, closes = name[kept], new_low[kept], new_high[kept], opens[kept], closes[kept]
        firsts, paired = firsts[kept], paired[kept]
    return name, firsts, low, high, paired, closes


def _passages(name: np.ndarray, firsts: np.ndarray, closes: np.ndarray, words: Words, window: int):
    """Symbols of many more rounds that span a window or more: name, first word, and span with a check."""
    name, firsts, closes = name.copy(), firsts.copy(), closes.copy()
    for turn in range(ROUNDS + 1, LONG_ROUNDS + 1):
        left = (name >> np.uint64(turn)) & np.uint64(1) == 0
        head = np.flatnonzero(left[:-1] & ~left[1:] & ~closes[:-1])
        name[head], closes[head] = _joined(name[head], name[head + 1]), closes[head + 1]
        kept = np.ones(len(name), bool)
        kept[head + 1] = False
        name, firsts, closes = name[kept], firsts[kept], closes[kept]
    ends = np.append(firsts[1:], len(words.starts))
    sums = np.cumsum(np.append(np.uint64(0), words.names >> np.uint64(9)), dtype=np.uint64)
    long = ends - firsts >= window
    firsts, ends = firsts[long], ends[long]
    check = mix(sums[ends] - sums[firsts]) >> np.uint64(32)
    return name[long], firsts, (check.astype(np.int64) << _SPAN_BITS) | (ends - firsts)


def _anchors(window: int):
    def run(batches):
        for batch in slices(batches):
            words = find_words(batch["text"])
            if not len(words.starts):
                continue
            name, firsts, low, high, paired, closes = _symbols(words.names, words.rows, ROUNDS)
            usable = paired & (high - low <= window)
            long_name, first, span = _passages(name, firsts, closes, words, window)
            row = words.rows[np.concatenate([firsts[usable], first])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([name[usable], long_name]).view(np.int64)),
                 pa.array(np.concatenate([np.zeros(usable.sum(), np.int64), span])), batch["id"].take(pa.array(row))],
                ["name", "span", "id"],
            )

    return run


def _in_text(names: np.ndarray, row: np.ndarray) -> np.ndarray:
    return names.view(np.uint64) + mix(row.astype(np.uint64))


def _cover(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of given stretches over each of ``size`` places."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps)[:-1]


def _open_windows(batch: pa.RecordBatch, words: Words, window: int):
    """What symbols tell of a batch: copied passages (first words, ends) and the windows left open.

    Of the latter come first words, two names, whether the text has the window before, and
    whether a symbol shows that the window is rare.
    """
    total, rows, names = len(words.starts), words.rows, words.names
    none = np.zeros(0, np.int64)
    if total < window:
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64), none.astype(bool), none.astype(bool)
    name, firsts, low, high, paired, closes = _symbols(names, rows, ROUNDS)
    usable = np.flatnonzero(paired & (high - low <= window))
    single = usable[~np.isin(name[usable], flat_lists(batch["shared"])[0].view(np.uint64))]
    rare = usable[~np.isin(name[usable], flat_lists(batch["common"])[0].view(np.uint64))]
    long_name, begins, spans = _passages(name, firsts, closes, words, window)
    copied = np.isin(_in_text(long_name, rows[begins]), _in_text(*flat_lists(batch["copied"])))
    begins, ends = begins[copied], (begins + (spans & ((1 << _SPAN_BITS) - 1)))[copied]
    # Each symbol without a second occurrence rules out the windows that hold its stretch;
    # windows inside a copied passage repeat for sure.
    settled = _cover(
        total + 1, np.concatenate([np.maximum(high[single] - window, 0), begins]),
        np.concatenate([low[single] + 1, ends - window + 1]),
    )
    starts = np.flatnonzero((rows[: total - window + 1] == rows[window - 1 :]) & (settled[: total - window + 1] == 0))
    first, second = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.uint64)
    for i in range(window):
        word = names[starts + i]
        first = first * np.uint64(0x9E3779B97F4A7C15) + word
        second = (second ^ (word >> np.uint64(7))) * np.uint64(0xD6E8FEB86659FD93) + word
    again = np.ones(len(starts), bool)
    again[np.unique(_in_text(mix(first), rows[starts]), return_index=True)[1]] = False
    bounded = _cover(total + 1, np.maximum(high[rare] - window, 0), low[rare] + 1)[starts] > 0
    return begins, ends, starts, mix(first), mix(second), again, bounded


def _windows(window: int):
    def run(batches):
        for batch in slices(batches):
            words = find_words(batch["text"])
            _, _, starts, name, check, again, bounded = _open_windows(batch, words, window)
            starts, name, check, bounded = starts[~again], name[~again], check[~again], bounded[~again]
            row = words.rows[starts]
            by_document = (mix(batch["id"].to_numpy().astype(np.uint64)) % np.uint64(SPREAD) + np.uint64(1))[row]
            check = (check >> np.uint64(64 - _CHECK_BITS)) | (np.where(bounded, np.uint64(0), by_document) << np.uint64(_CHECK_BITS))
            place = starts - words.firsts[row] + text_tags(words)[row]
            yield pa.RecordBatch.from_arrays(
                [pa.array(name.view(np.int64)), pa.array(check.view(np.int64)), batch["id"].take(pa.array(row)), pa.array(place)],
                ["name", "check", "id", "place"],
            )

    return run


def _keep(window: int):
    def run(batches):
        for batch in slices(batches):
            words = find_words(batch["text"])
            begins, ends, starts, _, _, again, _ = _open_windows(batch, words, window)
            places, row = flat_lists(batch["later"])
            later = places - text_tags(words)[row]
            # Places of another text under the same id have other upper bits.
            later = (later + words.firsts[row])[(later >= 0) & (later < words.counts[row])]
            starts = np.concatenate([starts[again], later])
            kept = _cover(len(words.starts), np.concatenate([starts, begins]), np.concatenate([starts + window, ends])) == 0
            texts, removed = [], []
            for i, text in enumerate(batch["text"]):
                mask = kept[words.firsts[i] : words.firsts[i + 1]]
                own_words = (text.as_py() or "").encode().split()
                gone = int(len(mask) - mask.sum())
                texts.append(b" ".join([own_words[k] for k in np.flatnonzero(mask)] if gone else own_words))
                removed.append(gone)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(words.counts.astype(np.int64)),
                 pa.array(removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"],
            )

    return run


def _later_places(windows: DataFrame) -> DataFrame:
    """Places, by ``id``, of windows that a smaller id has too.

    The upper bits of ``check`` tell where a frequent window is compared first.
    """
    earliest = lambda *keys: F.min("id").over(Window.partitionBy(*keys))
    spread = F.shiftright("check", _CHECK_BITS) > 0
    judged = windows.withColumn("later", F.col("id") > earliest("name", "check")).where(F.col("later") | spread)
    # What is settled stays with its document; the earliest of all places meet by window.
    keyed = judged.select(
        "id", "place", "later", F.when(F.col("later"), F.col("id")).otherwise(F.col("name")).alias("name"),
        F.when(F.col("later"), -1).otherwise(F.col("check").bitwiseAND((1 << _CHECK_BITS) - 1)).alias("check"),
    )
    later = keyed.withColumn("later", F.col("later") | (F.col("id") > earliest("name", "check"))).where("later")
    return later.groupBy("id").agg(F.collect_list("place").alias("later"))


def drop_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drop each word covered by ``window`` words in a row that already start earlier.

    Earlier means in a document with a smaller ``doc_id``, or further ahead in the
    same document.  Windows are judged on the input, so what one passage loses
    never changes the verdict on another.  Needs columns ``doc_id`` and ``text``;
    others are ignored.  Returns ``doc_id``, ``text`` (kept words joined by one
    space), ``n_words`` and ``n_removed`` for every input row.

    A null text has no words.  A null id counts as the largest.  Rows that repeat
    both id and text are one document and get the same result.  Different texts
    under one id are parts of one document: what they share with each other stays.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("id"), F.col("doc_id").cast("long"), "text")
    anchors = texts.select("id", "text").mapInArrow(_anchors(window), "name long, span long, id long")
    long = F.col("span") > 0
    repeated = (
        anchors.groupBy("name", "span").agg(F.count("*").alias("n"), F.min(F.when(long, F.col("id"))).alias("first"))
        .where("n > 1").withColumn("common", F.col("n") > COMMON).select("name", "span", "first", "common")
    )
    shared = materialize(
        anchors.join(repeated, ["name", "span"]).where(~long | (F.col("id") > F.col("first"))).groupBy("id")
        .agg(
            F.collect_set(F.when(~long, F.col("name"))).alias("shared"),
            F.collect_set(F.when(~long & F.col("common"), F.col("name"))).alias("common"),
            F.collect_set(F.when(long, F.col("name"))).alias("copied"),
        )
    ).hint("shuffle_hash")
    known = texts.join(shared, "id", "left")
    windows = known.mapInArrow(_windows(window), "name long, check long, id long, place long")
    return known.join(_later_places(windows).hint("shuffle_hash"), "id", "left").mapInArrow(
        _keep(window), "doc_id long, text string, n_words long, n_removed long"
    )
