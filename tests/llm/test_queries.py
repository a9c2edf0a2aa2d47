"""Queries over a folder of tables: columns and values against their definitions."""

import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from cardledger.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def remainder(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


def test_base_score_of_every_document(spark, folder, documents):
    lower = {i: re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "") for i, r in documents.items()}
    tokens = {i: [*WORD.findall(t), None] for i, t in lower.items()}
    counts = Counter(w for i, t in tokens.items() if remainder(i) != 1 for w in t)
    total = sum(counts.values())
    share = math.log10(total + 0.5 * (len(counts) + 1))
    rows = queries.document_probabilities(spark, folder)
    assert rows.columns[:7] == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    rows = rows.collect()
    assert len(rows) == len(documents)
    for r in rows:
        own = tokens[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            remainder(r["doc_id"]) == 1, len(own), sum(w in counts for w in own), total)
        assert r["base_score"] == pytest.approx(sum(math.log10(counts[w] + 0.5) - share for w in own), rel=1e-9)
        assert r["score"] < 0


def test_mix_takes_about_the_target_of_every_source(spark, folder, documents):
    taken, target = defaultdict(int), {}
    rows = queries.source_mix(spark, folder).collect()
    assert len(rows) == len(documents)
    for r in rows:
        source = documents[r["doc_id"]]["source"]
        assert r["size"] == len(WORD.findall(documents[r["doc_id"]]["text"] or "")) and 0 <= r["taken"] <= 2 * r["size"]
        taken[source] += r["taken"]
        target[source] = r["target"]
    longest = max(r["size"] for r in rows)
    assert all(abs(taken[s] - target[s]) <= max(0.05 * target[s], longest) for s in target)


def test_kept_documents_name_their_group(spark, folder, documents):
    rows = queries.near_duplicates_of_documents(spark, folder).collect()
    assert {r["doc_id"] for r in rows} == documents.keys()
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) and r["component_id"] <= r["doc_id"] for r in rows)
