"""Jobs compared with plain-Python versions of the same rules over whole given tables.

Each brute-force version walks rows one at a time in the order the rules
describe (groups in id order, the leader walk in ascending id, nested loops
for matching), so it shares no code or plan with the Spark jobs.
"""

from __future__ import annotations

import collections
import hashlib
import json
import os
import re
import unicodedata
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pytest

from shelfspark.plans import feeds, publishing, resolution


def _nn(x):
    return None if x is None or (isinstance(x, float) and x != x) else x


def _without(words, drop):
    """(gap before, word) pairs without those that ``drop`` counts from a place on; gaps grow together."""
    kept, gap, at = [], "", 0
    while at < len(words):
        if count := drop(words, at):
            gap += "".join(before for before, _ in words[at : at + count])
            at += count
        else:
            kept.append((gap + words[at][0], words[at][1]))
            gap, at = "", at + 1
    return kept


def _rule_title(t):
    """Word-by-word model of the cleaned title: no sales words, then no sizes, then no condition words."""
    pieces = re.split(r"(\W+)", (t or "").lower())
    words = [("", pieces[0]), *zip(pieces[1::2], pieces[2::2], strict=True)]

    def sales(ws, i):
        if [w for _, w in ws[i : i + 2]] == ["pre", "owned"] and ws[i + 1][0] == "-":
            return 2
        return int(ws[i][1] in {"used", "authentic", "genuine", "vintage", "rare"})

    def size(ws, i):
        word = ws[i][1]
        if word in ("size", "sz"):
            return 2 * (i + 1 < len(ws) and ws[i + 1][1].isdecimal() and ws[i + 1][0].isspace())
        return int(any(word.startswith(s) and word[len(s) :].isdecimal() for s in ("size", "sz")))

    state = lambda ws, i: int(ws[i][1] in {"excellent", "good", "fair", "poor", "condition"})
    for drop in (sales, size, state):
        words = _without(words, drop)
    return " ".join(w for _, w in words if w)


def _host(u):
    if u is None or u == "":
        return "unknown"
    m = re.search(r"//([^/]*)", u)
    return ".".join(m.group(1).split(".")[-2:]) if m else ""


def _canon_part(s):
    s = re.sub(r"[^a-z0-9 ]", "", (s or "").lower())
    return re.sub(r" +", " ", s).strip()


def _canonical(row):
    size = row.size if _nn(row.size) is not None else "None"
    return f"{_canon_part(row.brand)}|{_canon_part(row.title)}|{size}"


def _fold(s):
    if s is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFKD", s.lower()) if not unicodedata.combining(c))


@pytest.fixture(scope="module")
def root(sf001):
    return sf001


@pytest.fixture(scope="module")
def priced(root):
    df = pd.read_parquet(os.path.join(root, "listings.parquet"))
    return df[df.price_cents.notna() & (df.price_cents > 0)].sort_values("id")


@pytest.fixture(scope="module")
def rule_groups(priced):
    groups = collections.OrderedDict()
    for r in priced.itertuples():
        key = hashlib.md5(f"{(r.brand or '').lower().strip()}|{_rule_title(r.title)}|{_host(r.image_url)}".encode())
        groups.setdefault(key.hexdigest(), []).append(r)
    return groups


def _golden(members):
    first = members[0]
    cheapest = min(members, key=lambda m: (m.price_cents, m.id))
    titled = [m for m in members if m.title]
    title = max(titled, key=lambda m: (len(m.title), -m.id)).title if titled else ""
    counts = collections.Counter(m.brand for m in members if m.brand)
    brand = min(counts, key=lambda b: (-counts[b], b)) if counts else None
    return (brand, title, _nn(first.category), _nn(first.size), _nn(first.color), _nn(first.image_url),
            int(cheapest.price_cents), _nn(cheapest.currency), len(members), tuple(m.id for m in members),
            tuple(m.seller_url for m in members if m.seller_url))


def _golden_of(row):
    return (row.brand, row.title, row.category, row.size_norm, row.color_norm, row.image_url, row.min_price_cents,
            row.currency, row.member_count, tuple(row.source_ids), tuple(row.seller_urls))


def test_rule_keys_and_golden_records(spark, root, rule_groups):
    want = {k: _golden(ms) for k, ms in rule_groups.items()}
    got = {r.hash_key: _golden_of(r) for r in resolution.build_canonical_products(spark, root).collect()}
    assert got == want


def test_product_links_and_statistics(spark, root, priced, rule_groups):
    want = {m.id: (k, m.id == ms[0].id, int(m.price_cents), m.seller_url, True)
            for k, ms in rule_groups.items() for m in ms}
    got = {r.source_id: (r.hash_key, r.is_primary, r.price_cents, r.seller_url, r.active)
           for r in resolution.build_product_links(spark, root).collect()}
    assert got == want
    n, p = len(priced), len(rule_groups)
    sizes = [len(g) for g in rule_groups.values()]
    st = resolution.dedupe_statistics(spark, root).collect()[0]
    assert (st.listings, st.products, st.duplicate_groups, st.singletons, st.largest_group, st.rows_removed) == (
        n, p, sum(s > 1 for s in sizes), sum(s == 1 for s in sizes), max(sizes), n - p)
    assert st.percent_removed == pytest.approx(100.0 * (n - p) / n)


def test_scaled_prices(spark, root, rule_groups):
    got = {r.id: r.normalized_price for r in resolution.scale_prices_in_group(spark, root).collect()}
    for ms in rule_groups.values():
        lo, hi = min(m.price_cents for m in ms), max(m.price_cents for m in ms)
        for m in ms:
            assert got[m.id] == pytest.approx(0.0 if hi == lo else (m.price_cents - lo) / (hi - lo))


@pytest.fixture(scope="module")
def leader_walk(root, priced):
    vec = pd.read_parquet(os.path.join(root, "listing_vectors.parquet"))
    members = priced[priced.id.isin(set(vec.listing_id))].sort_values("id")
    vec = vec.set_index("listing_id").loc[members.id]
    m = np.stack([np.asarray(v, dtype=np.float64) for v in vec.embedding])
    norms = np.linalg.norm(m, axis=1)
    unit = m / np.where(norms == 0, 1.0, norms)[:, None]
    sims = unit @ unit.T
    ids = members.id.to_numpy()
    leader = {}
    for i, a in enumerate(ids):
        if a in leader:
            continue
        leader[a] = a
        for j in range(i + 1, len(ids)):
            b = ids[j]
            if b not in leader and norms[i] > 0 and norms[j] > 0 and sims[i, j] >= 0.8:
                leader[b] = a
    rows = {r.id: r for r in members.itertuples()}
    keys = {a: hashlib.md5(_canonical(rows[leader[a]]).encode()).hexdigest() for a in ids}
    return leader, keys, rows


def test_leader_clusters(spark, root, leader_walk):
    leader, keys, _ = leader_walk
    got = {r.id: (r.leader_id, r.hash_key) for r in resolution.cluster_by_leader(spark, root).collect()}
    assert got == {a: (leader[a], keys[a]) for a in leader}


@pytest.fixture(scope="module")
def kept_docs(leader_walk):
    leader, keys, rows = leader_walk
    kept = {}
    for a in sorted(leader):
        kept.setdefault((keys[a], rows[a].price_cents), a)
    by_key = collections.defaultdict(list)
    for a in sorted(kept.values()):
        by_key[keys[a]].append(a)
    return by_key, leader, rows


def test_same_price_drop_and_cluster_products(spark, root, kept_docs):
    by_key, leader, rows = kept_docs
    got = {r.id: (r.hash_key, r.leader_id) for r in resolution.drop_same_price_offers(spark, root).collect()}
    assert got == {a: (k, leader[a]) for k, ids in by_key.items() for a in ids}
    want = {k: _golden([rows[a] for a in ids]) for k, ids in by_key.items()}
    got = {r.hash_key: _golden_of(r) for r in resolution.embedding_canonical_products(spark, root).collect()}
    assert got == want


def test_term_postings(spark, root):
    docs = publishing.product_offer_documents(spark, root).collect()
    terms = collections.defaultdict(collections.Counter)
    for d in docs:
        for w in re.findall(r"[^\W_]+", d.title or ""):
            terms[("title", d.doc_id)][w.lower()] += 1
        for field in ("brand", "category"):
            if d[field]:
                terms[(field, d.doc_id)][d[field]] += 1
        for o in d.offers:
            if o.marketplace:
                terms[("offers.marketplace", d.doc_id)][o.marketplace.lower()] += 1
    df = collections.Counter((field, term) for (field, _), c in terms.items() for term in c)
    want = {(field, term, doc): (tf, sum(c.values()), df[(field, term)])
            for (field, doc), c in terms.items() for term, tf in c.items()}
    got = {(r.field, r.term, r.doc_id): (r.tf, r.length, r.df) for r in publishing.term_postings(spark, root).collect()}
    assert got == want


# Known brands and colors of the title rules, in the order they are tried.
BRANDS = ["Red Tape", "boAt", "Sony", "Samsung", "JBL", "Noise", "Boult", "Apple", "OnePlus", "Puma", "Adidas",
          "Nike", "Allen Solly", "Hush Puppies", "Red Chief", "Woodland", "U.S. Polo", "HRX"]
COLORS = ["Black", "White", "Blue", "Red", "Green", "Yellow", "Brown", "Grey", "Gray", "Pink", "Purple", "Orange",
          "Beige", "Silver", "Gold", "Maroon", "Navy", "Teal", "Olive", "Cream", "Multicolor", "Multi"]


def _title_brand(t):
    known = [b for b in BRANDS if (t or "").casefold().startswith(b.casefold())]
    return (known or (t or "").split() or [None])[0]


def _title_color(t, brand):
    """Word-by-word model: two listed colors with one space or hyphen between, else the first listed."""
    before, _, after = (t or "").partition(brand) if brand else (t or "", "", "")
    pieces = re.split(r"(\W+)", before + after)
    listed = {c.lower() for c in COLORS}
    is_color = [p.lower() in listed for p in pieces]
    for i in range(0, len(pieces) - 2, 2):
        if is_color[i] and is_color[i + 2] and pieces[i + 1] in (" ", "-"):
            return "".join(pieces[i : i + 3])
    present = {p.lower() for p in pieces[::2]}
    return next((c for c in COLORS if c.lower() in present), "")


def test_title_brand_and_color(spark, root):
    df = pd.read_parquet(os.path.join(root, "listings.parquet"))
    want = {r.id: (_title_brand(r.title), _title_color(r.title, _title_brand(r.title))) for r in df.itertuples()}
    got = {r.id: (r.brand_tag, r.color_tag) for r in feeds.tag_title_attributes(spark, root).collect()}
    assert got == want


class _Elements(HTMLParser):
    """Every element with its attributes and all text inside it, in document order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open, self.all = [], []

    def handle_starttag(self, tag, attrs):
        e = {"tag": tag, "attrs": dict(attrs), "text": ""}
        self.all.append(e)
        self.open.append(e)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i]["tag"] == tag:
                del self.open[i:]
                break

    def handle_data(self, data):
        for e in self.open:
            e["text"] += data


def _page_brand(page):
    p = _Elements()
    p.feed(page)
    p.close()
    for e in p.all:
        if e["attrs"].get("id") == "bylineInfo":
            t = e["text"].strip()
            store = re.match(r"Visit the (.+) Store$", t)
            t = store.group(1) if store else t[len("Brand:"):].strip() if t.startswith("Brand:") else t
            if t:
                return t
            break
    for i, e in enumerate(p.all):
        if e["text"].strip() == "Brand":
            following = [f for f in p.all[i + 1:] if f["text"] and f["text"] not in e["text"]]
            if following and following[0]["text"].strip():
                return following[0]["text"].strip()
            break
    for e in p.all:
        if e["tag"] == "script" and e["attrs"].get("type") == "application/ld+json" and '"brand"' in e["text"]:
            try:
                doc = json.loads(e["text"])
            except ValueError:
                doc = None
            b = doc.get("brand") if isinstance(doc, dict) else None
            if isinstance(b, dict) and b.get("name"):
                return b["name"].strip()
            m = re.search(r'"name"\s*:\s*"([^"]*)"', e["text"])
            if m and m.group(1).strip():
                return m.group(1).strip()
    return None


def test_page_brands(spark, root):
    pages = pd.read_parquet(os.path.join(root, "product_pages.parquet")).sort_values("fetched_at")
    latest = pages.groupby("url").tail(1)
    want = {r.url: _page_brand(r.html) if r.status == 200 and r.html is not None else None for r in latest.itertuples()}
    got = {r.url: r.brand for r in feeds.mine_page_brands(spark, root).collect()}
    assert got == want


RUN_TS = pd.Timestamp("2026-07-01T00:00:00")


def test_upsert_products(spark, root, rule_groups):
    current = pd.read_parquet(os.path.join(root, "products.parquet"))
    nxt = {r.hash_key: [r.id, _nn(r.brand), _nn(r.title), _nn(r.category), _nn(r.size_norm), _nn(r.color_norm),
                        _nn(r.image_url), None if _nn(r.min_price_cents) is None else int(r.min_price_cents),
                        _nn(r.currency), r.first_seen.tz_localize(None), r.last_seen.tz_localize(None)]
           for r in current.itertuples()}
    next_id = int(current.id.max())
    for key, ms in sorted(rule_groups.items(), key=lambda kv: kv[1][0].id):
        g = _golden(ms)
        attrs = [g[0], g[1], g[2], g[3], g[4], g[5], g[6], g[7]]
        if key in nxt:
            nxt[key][1:9] = attrs
        else:
            next_id += 1
            nxt[key] = [next_id, *attrs, RUN_TS, RUN_TS]
    from shelfspark.plans import loads

    got = {r.hash_key: [r.id, r.brand, r.title, r.category, r.size_norm, r.color_norm, r.image_url, r.min_price_cents,
                        r.currency, pd.Timestamp(r.first_seen), pd.Timestamp(r.last_seen)]
           for r in loads.upsert_products(spark, root).collect()}
    assert got == nxt


def test_enriched_catalog_rows(spark, root):
    got = {(r.file_name, r.line_no): (r.source_item_id, r.title, r.brand, r.color)
           for r in feeds.enrich_listings(spark, root).collect()}
    brands = {r.url: r.brand for r in feeds.mine_page_brands(spark, root).collect()}
    rows = feeds.filter_categories(spark, root).collect()
    want = {}
    for r in rows:
        if r.product_url:
            brand = brands.get(r.product_url)
            if brand is None:
                continue
        else:
            brand = _title_brand(r.title)
        want[(r.file_name, r.line_no)] = (r.asin, r.title, brand, _title_color(r.title, brand))
    assert got == want


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, start=1):
        cur = [i]
        for j, cb in enumerate(b, start=1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]
