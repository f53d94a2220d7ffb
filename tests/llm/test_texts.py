"""Operators on texts, compared with plain Python versions over small made-up rows."""

import random
import re

import numpy as np
import pytest
import xxhash

from shelfspark.llm import pieces, repeats
from shelfspark.llm.line_templates import drop_recurring_lines
from shelfspark.llm.mixing import mix_sources, mixed_documents
from shelfspark.llm.personal_data import KINDS, find_personal_data, personal_data
from shelfspark.llm.pieces import Vocabulary, decode_documents, encode_documents
from shelfspark.llm.quality import keep_good, rising_steps, score_documents
from shelfspark.llm.repeats import drop_repeated_passages
from shelfspark.llm.simhash import fingerprint, near_duplicates, one_of_each_group

SCHEMA = "text string, source string, doc_id long, id long, extra string"
ODD = [None, "", " \n\t ", "one", "ä\u2028b é", "w " * 3000, "x" * 70_000, "a b c d " * 40, "same words " * 30, "same words " * 30]


def made_up_texts(n, seed):
    """Made-up sentences over a few words, with passages copied between texts."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 200))) for _ in range(n)]
    for _ in range(n):
        source, target = rng.randrange(n), rng.randrange(n)
        parts, own = texts[source].split(), texts[target].split()
        start, at = rng.randint(0, len(parts)), rng.randint(0, len(own))
        texts[target] = " ".join(own[:at] + parts[start : start + rng.randint(15, 150)] + own[at:])
    return texts


@pytest.fixture(scope="module")
def rows():
    texts = ODD + made_up_texts(60, 1)
    out = [(text, [None, "b", "a", "c"][i % 4], i * 3 % len(texts), 7, "x") for i, text in enumerate(texts)]
    return out + [("no id at all", "a", None, 7, "x")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def in_order(rows):
    return sorted(rows, key=lambda r: (r[2] is None, r[2]))


@pytest.mark.parametrize("common", [repeats.COMMON, 0])
def test_repeated_passages_equal_a_plain_walk(documents, rows, empty, monkeypatch, common):
    # At 0 all windows with repeated symbols count as frequent.
    monkeypatch.setattr(repeats, "COMMON", common)
    seen, want = set(), {}
    for text, _, doc_id, _, _ in in_order(rows):
        words = (text or "").encode().split()
        kept = [True] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                kept[i : i + 20] = [False] * 20
            seen.add(window)
        stay = b" ".join(w for w, k in zip(words, kept, strict=True) if k).decode()
        want[doc_id] = (stay, len(words), len(words) - sum(kept))
    got = drop_repeated_passages(documents).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == want
    assert len(got) == len(rows) and any(r.n_removed for r in got)
    assert drop_repeated_passages(empty).count() == 0


def test_fingerprints_hold_majority_bits():
    for text in ["A b  C\nd E f", "one two", "x", "", None]:
        words = (text or "").lower().split()
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(text) == want


def test_near_duplicate_groups_equal_all_pairs(spark, empty):
    rng = random.Random(4)
    base = [" ".join(rng.choices("abcdefghijklmnop", k=400)) for _ in range(12)]
    texts = ODD + [b if k == 0 else b[: 2 * k] + "z" + b[2 * k + 1 :] for b in base for k in range(6)]
    rows = [(text, "a", i, 7, "x") for i, text in enumerate(texts)]
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints, groups = [fingerprint(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            groups[i] = min(groups[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    assert [got[i].component_id for i in range(len(texts))] == groups
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert len(set(groups)) < len(texts) - 20
    stay = one_of_each_group(spark.createDataFrame(rows + rows[:3], SCHEMA))
    assert stay.columns == ["text", "source", "doc_id", "id", "extra"]
    assert sorted(r.doc_id for r in stay.collect()) == sorted(set(groups))
    assert near_duplicates(empty).count() == 0 and one_of_each_group(empty).count() == 0


def test_mix_meets_targets_in_any_order(documents, rows, empty):
    got = {r.doc_id: r for r in mix_sources(documents, block_words=4).collect()}
    sizes = {r[2]: len((r[0] or "").split()) if r[0] != ODD[4] else 2 for r in rows}
    assert {i: r.size for i, r in got.items()} == sizes
    assert all(0 <= r.taken <= 2 * r.size for r in got.values())
    by_source = {}
    for _, source, doc_id, _, _ in rows:
        by_source.setdefault(source, []).append(got[doc_id])
    assert sum(r[0].target for r in by_source.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for members in by_source.values():
        assert sum(r.taken for r in members) == pytest.approx(members[0].target, abs=8)
        assert members[0].target <= 2 * members[0].source_size
    again = mix_sources(documents.orderBy("text").repartition(2), block_words=4)
    assert {r.doc_id: r.taken for r in again.collect()} == {i: r.taken for i, r in got.items()}
    taken, texts = {}, {r[2]: r[0] for r in rows}
    for r in mixed_documents(documents, block_words=4).collect():
        assert r.text in texts[r.doc_id]
        taken[r.doc_id] = taken.get(r.doc_id, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
    assert taken == {i: r.taken for i, r in got.items() if r.taken}
    assert mix_sources(empty).count() == 0 and mixed_documents(empty).count() == 0


def test_lines_with_a_known_template_go(spark, empty):
    long = "all the words of this line stay the same but for one {} in it"
    texts = ["Page 1 of 20\nfresh", "Page 2 of 31\n\nown words", long.format("thing"), long.format("word") + "\nend", None, "", "fresh\nfresh"]
    rows = [(text, "a", i, 7, "x") for i, text in enumerate(texts)]
    got = {r.doc_id: r for r in drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i].text for i in range(7)] == [texts[0], "\nown words", texts[2], "end", None, "", ""]
    assert [got[i].n_dropped for i in range(7)] == [0, 1, 0, 1, 0, 0, 2]
    assert [got[i].n_lines for i in range(7)] == [2, 3, 1, 2, 0, 0, 2]
    assert drop_recurring_lines(empty).count() == 0


def test_lines_that_differ_in_names_go(spark):
    long = "sent by {} of the sales team to {} for a last look at it"
    texts = ["Posted by Anna in News", "Posted by Omar in News\nown", "Posted by Anna in News", "Posted by user42 in News",
             long.format("Anna", "Omar"), long.format("Omar", "Lena"), "Posted by people we know", "sent by us"]
    rows = [(text, "a", i, 7, "x") for i, text in enumerate(texts)]
    got = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert [got[i] for i in range(8)] == [texts[0], "own", "", "", texts[4], "", *texts[6:]]


def test_lines_of_numbers_only_equal_exact_copies(spark):
    numbers = " ".join(map(str, range(12)))
    texts = ["12 30 41\nItem41", "7 8 9", "Item42", "12 30 41", numbers, numbers + "0", "word " + numbers, "other " + numbers]
    rows = [(text, "a", i, 7, "x") for i, text in enumerate(texts)]
    got = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i] for i in range(8)] == [*texts[:3], "", *texts[4:]]


# All personal data here is made up for the test.
@pytest.mark.parametrize(("text", "want"), [
    ("to jo.e+1@mail.example.com.", [("email", "jo.e+1@mail.example.com", True)]),
    ("a@@b.c x@y, 1.2.3.4.5 and 1.2.3.256", [("ip", "1.2.3.4", True)]),
    ("4111 1111-1111 1111 or 4111111111111112", [("card", "4111 1111-1111 1111", True)]),
    ("+1 (555) 010-9999 or +12", [("phone", "+1 (555) 010-9999", True)]),
    ("é jo [at] mail (dot) example dot com now", [("email", "jo [at] mail (dot) example dot com", False)]),
    ("jо@exаmple.com", [("email", "jо@exаmple.com", False)]),
    ("plus one five five five zero one zero nine nine.", [("phone", "plus one five five five zero one zero nine nine", False)]),
    ("jo {at} example.com", [("email", "jo {at} example.com", False)]),
    ("jo <at> example.com", [("email", "jo <at> example.com", False)]),
    ("jo [ at ] example.com", [("email", "jo [ at ] example.com", False)]),
    ("jo (AT) example.com", [("email", "jo (AT) example.com", False)]),
    ("jo at example[.]com", [("email", "jo at example[.]com", False)]),
    ("+1 555 010 nine nine nine nine", [("phone", "+1 555 010 nine nine nine nine", False)]),
    ("plus one five five five 010 9999. One more", [("phone", "plus one five five five 010 9999", False)]),
    ("plus one five five five 010 9999", [("phone", "plus one five five five 010 9999", False)]),
    ("+1 (555) 010 nine 999", [("phone", "+1 (555) 010 nine 999", False)]),
    ("4111 1111 1111 one one one one", [("card", "4111 1111 1111 one one one one", False)]),
    ("192 dot 168 dot 1 dot 20", [("ip", "192 dot 168 dot 1 dot 20", False)]),
    ("192[.]168[.]1[.]20", [("ip", "192[.]168[.]1[.]20", False)]),
    ("192 (.) 168.1 dot 20", [("ip", "192 (.) 168.1 dot 20", False)]),
    ("1 dot 2 dot 3, 300 dot 1 dot 1 dot 1", []),
    ("meet at noon. one two three, dot", []),
    (None, []),
])
def test_personal_data_is_found_in_place(text, want):
    assert [(KINDS[k], text[a:b], plain) for a, k, b, plain in find_personal_data(text)] == want


def test_plain_personal_data_equals_the_patterns(spark, empty):
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices("a1.@-_ é", k=30))
        found = find_personal_data(text)
        assert [(a, b) for a, k, b, plain in found if k == 0 and plain] == [m.span() for m in email.finditer(text)]
        assert [(a, b) for a, k, b, plain in found if k == 1 and plain] == [
            m.span() for m in ip.finditer(text) if all(int(p) < 256 for p in m[0].split("."))
        ]
    assert personal_data(empty).count() == 0


def test_tokens_equal_the_library_and_decode(documents, rows, empty):
    import os

    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    texts = ["  two  spaces ", "\n\n x\t y", " " * 40 + "end", "é漢字🙂", "ab" * 200, "a\x00b\r\n", "<s> <0x0A>", "naïve; });\r"]
    ids, bounds = Vocabulary(path).encoder().encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:], strict=False)] == [library.encode(t) for t in texts]
    want = {r[2]: (library.encode(r[0] or ""), r[0] or "") for r in rows}
    got = decode_documents(encode_documents(documents)).collect()
    assert {r.doc_id: (r.tokens, r.decoded) for r in got} == want
    assert encode_documents(empty).count() == 0


def test_common_words_stay_known_when_the_memory_of_words_is_full(monkeypatch):
    import os

    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, encoder = SentencePieceProcessor(model_file=path), pieces.Encoder(Vocabulary(path))
    monkeypatch.setattr(pieces, "REMEMBERED_WORDS", 100)
    for i in range(50):
        text = "common words return " * 3 + " ".join(f"rare{i}x{j}" for j in range(20))
        assert encoder.encode([text])[0].tolist() == library.encode(text)
        assert len(encoder.known) <= 100 + 23
        # A text without the common words doesn't bring them back.
        encoder.encode([" ".join(f"new{i}x{j}" for j in range(20))])
        assert {"▁common", "▁words", "▁return"} <= encoder.known.keys()


def test_quality_is_learned_from_labels(spark, empty):
    rng = random.Random(5)
    words = [f"{a}{b}n" for a in "bdfglmst" for b in "aeiou"]
    good = [" ".join(rng.choices(words, k=rng.randint(30, 90))) + "." for _ in range(300)]
    bad = [f"{rng.choice(words).upper()}!! " * rng.randint(30, 90) for _ in range(200)]
    rows = [(text, "a", i, 7, "x") for i, text in enumerate(good + bad + [None, ""])]
    documents = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(500) if i % 3] + [(None, 1), (1, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_documents(documents, labels).collect()}
    assert len(scores) == 502 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i < 300) for i in range(0, 500, 3)]) > 0.97
    assert {r.doc_id for r in keep_good(documents, labels).collect()} >= {i for i in range(300) if scores[i] > 0.3}
    assert {r.score for r in score_documents(documents, labels.limit(0)).collect()} == {0.5}
    assert score_documents(empty, labels).count() == 0
    steps, chances = rising_steps(np.array([1.0, 2, 3, 4]), np.array([0.0, 1, 0, 1]))
    assert steps.tolist() == [1, 2.5, 4] and chances.tolist() == [0, 0.5, 1]


def test_pipeline_stages_keep_columns(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns, name
    tokens = corpus_pipeline.run(spark, sf0001)
    assert tokens.where("n_tokens > 0").count() == tokens.count() > 100
