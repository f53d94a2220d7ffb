"""Conversation prefixes, spelling variants and toxicity scores over small made-up rows."""

import hashlib
import itertools
import random

import pytest

from shelfspark.llm import prefix_tree as trees
from shelfspark.llm.prefix_tree import member_digests, prefix_tree
from shelfspark.llm.spelling import spelling_variants
from shelfspark.llm.toxicity import score_toxicity

TURNS = "conv_id long, turns array<struct<role: string, text: string>>, depth int, digest string"


def plain_tree(conversations):
    """Nodes by their turns, with all members."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    nodes = {}
    for node in sorted(members, key=len, reverse=True):
        below = [n for n in members if len(n) == len(node) + 1 and n[:-1] == node]
        size = len(node[-1][1].encode()) if node else 0
        leaves = sum(nodes[n][5] for n in below) or 1
        saved = (len(members[node]) - 1) * size + sum(nodes[n][6] for n in below)
        parent = min(members[node[:-1]]) if node else None
        nodes[node] = (min(members[node]), len(node), parent, len(members[node]), len(below), leaves, saved)
    return members, nodes


@pytest.mark.parametrize("counters", [trees.MOST_COUNTERS, 8])
def test_prefix_tree_equals_plain_nodes(spark, monkeypatch, counters):
    # With 8 counters the sketch is full, and nearly every prefix is grouped exactly.
    monkeypatch.setattr(trees, "MOST_COUNTERS", counters)
    rng = random.Random(4)
    # Made-up turns; many conversations start alike, and a third are equal.
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "yes", "née", "no " * 50]))
    conversations = {i * 3: [turn() for _ in range(rng.choice([0, 1, 2, 3, 9]))] for i in range(80)}
    conversations |= {1000 + i: [("user", "same"), ("assistant", "again")] for i in range(40)}
    rows = [(c, [(r or None, t or None) for r, t in turns] or None, 5, "x") for c, turns in conversations.items()]
    rows += [rows[3], rows[-1], (None, [("user", "no id")], 5, "x")]
    tree = prefix_tree(spark.createDataFrame(rows, TURNS).repartition(5))
    members, want = plain_tree(conversations)
    assert sorted(map(tuple, tree.nodes.collect()), key=str) == sorted(want.values(), key=str)
    ends = {node: [c for c in sorted(m) if len(conversations[c]) == len(node)] for node, m in members.items()}
    digests = {want[n][:2]: hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for n, m in ends.items() if m}
    assert {(r.conv_id, r.depth): r.ends_sha256 for r in member_digests(tree.ends).collect()} == digests


def test_prefix_tree_of_nothing_is_empty(spark):
    tree = prefix_tree(spark.createDataFrame([], TURNS))
    assert tree.nodes.count() == 0 and member_digests(tree.ends).count() == 0


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(9)
    words = {"".join(rng.choices("abé", k=rng.randint(7, 9))) for _ in range(300)} | {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "short"}
    counts = {w: rng.choice([1, 2, 2, 3, 30, 400]) for w in sorted(words)}
    counts |= {"chainaa": 2, "chainab": 30, "chainbb": 400}
    texts = [f"{w.upper() if w.isascii() else w}-{w},{w}" if n == 3 else f"{w} " * n for w, n in counts.items()]
    texts += [None, "", "1234567 !?", "x" * 50_000]
    rows = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n long, word string").repartition(3)
    counts = {w: n for w, n in counts.items() if n > 1 and len(w) > 6}
    near = {w: [] for w in counts}
    for a, b in itertools.combinations(counts, 2):
        if one_letter_apart(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {w: min(others, key=lambda v: (-counts[v], v), default=None) for w, others in near.items()}
    form = {w: f if f and counts[f] >= 10 * counts[w] else None for w, f in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    want = {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(rows).collect()}
    assert {w: (got.get(w), want.get(w)) for w in got.keys() | want.keys() if got.get(w) != want.get(w)} == {}
    assert want["chainaa"][:2] == ("chainab", "chainbb")
    assert spelling_variants(rows.limit(0)).count() == 0


def test_toxicity_is_learnt_from_labels(spark):
    rng = random.Random(2)
    plain = [f"word{i}" for i in range(40)]
    # Insults that are made up for the test; one has many endings.
    insults = ["zorblat", "Gr1mble"] + [f"vornik{e}" for e in ("en", "er", "ung", "lich")]
    rows, labels = [], []
    for i in range(900):
        words = rng.choices(plain, k=rng.randint(5, 80))
        toxic = i % 7 == 0
        for _ in range(4 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        rows.append((i, " ".join(words), i % 2, "x"))
        labels.append((i, int(toxic)))
    rows += [(9000, None, 0, "x"), (9001, "", 0, "x"), (9002, "x" * 100_000, 0, "x"), (5, rows[5][1], 0, "x")]
    labels += [(None, 1), (9100, None), (9101, 1), (8, 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score int, features string").repartition(3)
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    scores = score_toxicity(documents, known.where("doc_id % 3 > 0 or doc_id is null")).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    apart = [r for r in scores if r.doc_id % 3 == 0 and r.doc_id < 900]
    right = [(r.score >= 0.7) == (r.doc_id % 7 == 0) for r in apart]
    assert sum(right) / len(right) > 0.97
    by_id = {r.doc_id: r.score for r in scores}
    assert max(by_id[9000], by_id[9001], by_id[9002]) < 0.5
    assert {r.score for r in score_toxicity(documents, known.limit(0)).collect()} == {0.5}
    assert {r.score for r in score_toxicity(documents, known.where("toxic = 0")).collect()} == {0.0}
    assert score_toxicity(documents.limit(0), known).count() == 0
