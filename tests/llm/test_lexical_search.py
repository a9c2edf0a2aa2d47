"""Ranked lexical search against a plain restatement of its formula."""

import math
import re
from collections import Counter

from cardledger.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# made-up texts: nulls, no terms, copies that tie, case beyond ASCII, a very long text
DOCS = [(1, "The cat sat"), (2, "the CAT sat"), (3, None), (4, ""), (5, "--- !?"), (6, "Ärger ärger cat_sat"), (7, "word " * 50_000 + "cat"),
        (8, "cat"), (9, "dog 42"), (10, "The cat sat"), (None, "cat cat cat")]
QUERIES = [(1, "cat sat cat"), (2, None), (3, "unheard of"), (4, "Ärger, 42!"), (5, "word " * 3000), (5, "dog"), (1, "cat sat cat"), (None, "cat")]


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(queries, docs, k):
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    counts = [(i, c) for i, c in counts if c]
    total = sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    texts = {}
    for item, text in {q for q in queries if q[0] is not None}:
        texts.setdefault(item, Counter()).update(terms(text))
    out = []
    for item, wanted in texts.items():
        scores = []
        for doc, held in counts:
            m = 75 + (25 * sum(held.values()) * len(counts)) // total
            score = sum(n * math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1))) * ((10**9 * held[t]) // (1000 * held[t] + 12 * m))
                        for t, n in wanted.items() if t in held)
            scores += [(-score, doc)] if score else []
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_ranking_equals_its_formula(spark, monkeypatch):
    queries = spark.createDataFrame([(*q, 0) for q in QUERIES], "item_id long, text string, doc_id int")
    docs = spark.createDataFrame([(*d, 0) for d in DOCS], "doc_id long, text string, item_id int")
    expected = plain_ranking(QUERIES, DOCS, 3)
    assert sorted(map(tuple, lexical_search.best_documents(queries, docs, k=3).collect())) == expected
    # small tiles, blocks and weights a product may hold: every sum is put together from parts
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 8192)
    monkeypatch.setattr(lexical_search, "TILE_TERMS", 1)
    assert sorted(map(tuple, lexical_search.best_documents(queries, docs, k=3).collect())) == expected
    for a, b in ((queries.limit(0), docs), (queries, docs.limit(0))):
        assert lexical_search.best_documents(a, b).count() == 0


def test_large_weights_are_spread_over_exact_products():
    import numpy as np

    weight = 3 * lexical_search._MOST_WEIGHT + 5
    (_, matrices), = lexical_search._weight_tiles(np.array([7]), np.array([0]), np.array([weight]))
    assert len(matrices) == 4 and sum(int(m.sum()) for _, m in matrices) == weight
    assert all(m.max() * 10**6 * lexical_search.TILE_TERMS < 2**53 for _, m in matrices)
