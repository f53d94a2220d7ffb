"""Encode texts to the ids of a SentencePiece vocabulary, and decode them again.

A text is cut into marked words: a word with the white space marks before it.  The
distinct words of a batch are sorted, which lays their trie out depth-first.  For
each prefix a forward pass keeps its best last piece, and the next word starts from
what it shares with the one before.

The vocabulary merges pairs by rank.  For such a vocabulary, pieces in a row are the
encoding of what they spell exactly if every two neighbours are the encoding of what
those two spell.  So a prefix has one last piece that fits the best encoding of what
comes before it, and the pass needs no other score.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections import defaultdict
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.texts import slices
from shelfspark.session import ship_package

MARK = "▁"
MODEL = "piece_bpe_32k.model"
# Words whose ids a task remembers; beyond that it forgets those it met least.
REMEMBERED_WORDS = 1 << 19
_SHORT = (2, 1)
_MARKS = MARK * 2
_encoders: list[Encoder] = []
_WORDS = re.compile(r"▁*[^▁\n\t]+|▁+|[\n\t]")


def gathered(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Put the pieces of ``flat`` that begin at ``starts`` and have ``sizes`` in a row."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - ends + sizes, sizes) + np.arange(total)]


class Vocabulary:
    """Ranked pieces with a byte fallback, as a SentencePiece model file of the BPE kind holds them."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        names = model.id_to_piece(list(range(size)))
        self.ids = {names[i]: i for i in range(size) if not special[i]}
        scores = model.get_score(list(range(size)))
        self.ranks = {piece: -scores[i] for piece, i in self.ids.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.spelled = [b"" if s else n.replace(MARK, " ").encode() for n, s in zip(names, special, strict=True)]
        for b, i in enumerate(self.bytes):
            self.spelled[i] = bytes([b])
        long = [piece for piece in self.ids if len(piece) > 1]
        if any(re.search(r"[^▁]▁|[\n\t]", piece) for piece in long):
            raise ValueError("pieces that span words are not supported")
        # Pieces that merging never builds can't be the last piece of a prefix.
        self.reached = [piece for piece in self.ids if len(piece) == 1 or self.merge(piece) == [piece]]
        sizes = defaultdict(set)
        for piece in self.reached:
            sizes[piece[-5:] if len(piece) > 4 else piece[-3:]].add(len(piece))
        reached = set(self.reached)
        for tail, found in sizes.items():
            found |= {size for size in range(2, len(tail)) if tail[-size:] in reached} | {1}
        # Sizes that a piece can have by its last five characters, or else by its last three, longest first.
        self.tails = {tail: tuple(sorted(found, reverse=True)) for tail, found in sizes.items() if len(tail) > 2}

    def merge(self, word: str) -> list[str]:
        """Merge neighbours by rank, leftmost first, until none can be merged."""
        parts: list[str | None] = list(word)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        ranks = self.ranks
        queue = [(ranks[p], i, p) for i in range(len(parts) - 1) if (p := word[i : i + 2]) in ranks]
        heapq.heapify(queue)
        while queue:
            _, i, piece = heapq.heappop(queue)
            j = after[i]
            if parts[i] is None or j >= len(parts) or parts[i] + parts[j] != piece:
                continue
            parts[i], parts[j], after[i] = piece, None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for a in (before[i], i):
                b = after[a] if a >= 0 else len(parts)
                if b < len(parts) and (pair := parts[a] + parts[b]) in ranks:
                    heapq.heappush(queue, (ranks[pair], a, pair))
        return [p for p in parts if p is not None]

    def encoder(self) -> Encoder:
        """An encoder that keeps what earlier tasks of this process learned."""
        if not _encoders or _encoders[0].vocabulary.ranks != self.ranks:
            _encoders[:] = [Encoder(self)]
        return _encoders[0]


class Encoder:
    """Encodes marked words and remembers them."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        # For each piece, which pieces can stand before it.
        self.fits = defaultdict(dict, {piece: {} for piece in vocabulary.reached})
        self.known: dict[str, int] = {}
        self.flat, self.starts, self.sizes = array("i"), array("q"), array("q")
        # How often each known word was met, counting earlier times less.
        self.met = np.zeros(0, np.int64)

    def _forget(self) -> None:
        """Forget the less common half of the words, or more if many are equally rare."""
        if not self.known:
            return
        # Words that no text was encoded with yet count as never met.
        met = np.pad(self.met, (0, len(self.known) - len(self.met)))
        common = met > np.partition(met, len(met) // 2)[len(met) // 2]
        starts, sizes = np.array(self.starts)[common], np.array(self.sizes)[common]
        # Words were numbered in the order in which they were learned.
        self.known = {word: i for i, word in enumerate(compress(self.known, common))}
        self.flat = array("i", gathered(np.array(self.flat), starts, sizes).tobytes())
        self.starts, self.sizes = array("q", (np.cumsum(sizes) - sizes).tobytes()), array("q", sizes.tobytes())
        self.met = met[common] // 2

    def _fits(self, before: str, piece: str) -> bool:
        """Whether two pieces in a row are the encoding of what they spell."""
        fit = self.fits[piece][before] = self.vocabulary.merge(before + piece) == [before, piece]
        return fit

    def learn(self, words: set[str]) -> None:
        """Encode words that are not known yet, in the order of their trie."""
        ids, tails = self.vocabulary.ids, self.vocabulary.tails
        fits = self.fits
        before, last = "", [""]
        # Not ``words - self.known.keys()``, which would go through all known words.
        for word in sorted(words.difference(self.known)):
            if word.startswith(_MARKS):
                # Marks in a row have equal ranks, so their merges depend on where the row starts.
                pieces = self.vocabulary.merge(word)
            else:
                shared = 0
                for a, b in zip(before, word, strict=False):
                    if a != b:
                        break
                    shared += 1
                del last[shared + 1 :]
                for end in range(shared + 1, len(word) + 1):
                    # The last piece of this prefix fits that of the prefix before it.
                    sizes = tails.get(word[end - 5 : end]) if end > 4 else None
                    for size in sizes or tails.get(word[max(0, end - 3) : end], _SHORT):
                        start = end - size
                        piece = word[start:end] if start >= 0 else ""
                        if piece in fits or size == 1:
                            if not start:
                                break
                            fit = fits[piece].get(last[start])
                            if fit or fit is None and self._fits(last[start], piece):
                                break
                    last.append(piece)
                before, pieces, end = word, [], len(word)
                while end:
                    piece = last[end]
                    pieces.append(piece)
                    end -= len(piece)
                pieces.reverse()
            try:
                found = [ids[piece] for piece in pieces]
            except KeyError:
                raw = self.vocabulary.bytes
                found = list(chain.from_iterable([ids[p]] if p in ids else [raw[b] for b in p.encode()] for p in pieces))
            self.known[word] = len(self.sizes)
            self.starts.append(len(self.flat))
            self.flat.extend(found)
            self.sizes.append(len(found))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin and the last one's end."""
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        found = [_WORDS.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        words = list(chain.from_iterable(found))
        at = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(at < 0)
        if len(unknown):
            new = [words[i] for i in unknown.tolist()]
            self.learn(set(new))
            at[unknown] = np.fromiter(map(self.known.__getitem__, new), np.int64, len(new))
        met = np.bincount(at, minlength=len(self.sizes))
        met[: len(self.met)] += self.met
        self.met = met
        # Copies, as an array can't grow while NumPy looks at it.
        flat, starts, sizes = np.array(self.flat), np.array(self.starts)[at], np.array(self.sizes)[at]
        bounds = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *map(len, found)])]
        return gathered(flat, starts, sizes), bounds


def encode_documents(documents: DataFrame, model: str | None = None) -> DataFrame:
    """Add ``tokens``, the ids of each whole text, as the SentencePiece library gives them.

    ``model`` is the path of a model file, by default ``piece_bpe_32k.model`` in the
    folder that ``TOKENIZER_DIR`` names; only the driver reads it.  Null and empty texts
    have no tokens.  Other columns are kept, but for one named ``tokens``.
    """
    ship_package(documents.sparkSession)
    vocabulary = Vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    documents = documents.drop("tokens")

    def run(batches):
        encoder = vocabulary.encoder()
        for batch in slices(batches):
            ids, bounds = encoder.encode([text or "" for text in batch["text"].to_pylist()])
            tokens = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
            yield batch.append_column("tokens", tokens)

    schema = documents.withColumn("tokens", F.array().cast("array<int>")).schema
    return documents.mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """Add ``decoded``, the text that ``tokens`` spell; null tokens spell an empty text.

    Decoding gives back every encoded text, but for the mark ``▁`` itself, which comes
    back as a space.  Ids of control pieces spell nothing.
    """
    ship_package(encoded.sparkSession)
    spelled = Vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)).spelled
    encoded = encoded.drop("decoded")

    def run(batches):
        sizes = np.array([len(s) for s in spelled])
        starts, flat = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(spelled), np.uint8)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                ids = part["tokens"].flatten().to_numpy(zero_copy_only=False)
                counts = part["tokens"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                text = gathered(flat, starts[ids], sizes[ids]).tobytes()
                ends = np.concatenate([[0], np.cumsum(sizes[ids])])[np.cumsum([0, *counts])].tolist()
                # The first mark stands before the text, not in it.
                texts = [text[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(ends, ends[1:], strict=False)]
                yield part.append_column("decoded", pa.array(texts, pa.string()))

    return encoded.mapInArrow(run, encoded.withColumn("decoded", F.lit("")).schema)
