"""The operators on small tables with odd rows, against plain restatements."""

import hashlib
import os
import re
import textwrap
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardledger.llm import (class_model, components, exact_search, languages, licences, main_text, mixing, near_duplicates,
                            packing, repeated_passages, tree_search)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# made-up texts: no words, nulls, copies, near copies, shared passages and a long one
BASE = " ".join(f"word{i}" for i in range(60))
TEXTS = {1: BASE, 2: BASE, 3: BASE.replace("word30", "other"), 4: "Intro here " + " ".join(BASE.split()[5:25]) + " end", 5: None, 6: "",
         7: " \t\n", 8: "One", 9: "one", 10: "a b c", 11: "ÄÖ ü x\n\nMIT", 12: " ".join(f"w{i % 997}" for i in range(9000)),
         13: BASE.upper(), 14: "x " * 40, 15: "<|endoftext|> stays  text"}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 3}", "clash", i) for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, id string, n_words long")


def words(text):
    return WORD.findall(text or "")


def test_mix_reaches_targets_without_exceeding_twice_a_source(docs):
    sizes = docs.select(F.col("doc_id").alias("id"), "source", mixing.word_count(F.col("text")).alias("size"))
    assert {r["id"]: r["size"] for r in sizes.collect()} == {i: len(words(t)) for i, t in TEXTS.items()}
    targets = mixing.source_targets(sizes, (3, 1, 2), 1.5, 2.0).collect()
    assert sum(r["target"] for r in targets) == pytest.approx(1.5 * sum(r["source_size"] for r in targets))
    assert all(r["target"] <= 2 * r["source_size"] for r in targets)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert max(r["count"] for r in mixed.groupBy("doc_id").count().collect()) <= 2
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_packing_keeps_every_token_once(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.packed_documents(docs, path, capacity=256, keep_ids=True).orderBy("doc_id", "piece").collect()
    ids = {}
    for r in rows:
        assert r["start"] == len(ids.setdefault(r["doc_id"], [])) and len(r["ids"]) == r["length"] <= 256
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        ids[r["doc_id"]] += r["ids"]
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in TEXTS.items()}
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 256 and len(ends) <= -(-sum(ends.values()) // 256) + 1
    assert packing.packed_documents(docs.limit(0), path).count() == 0


def test_corpus_ends_as_token_ids(spark, docs):
    rows = corpus_pipeline.pack_sequences(spark, docs.union(docs), "").collect()
    assert len(rows) >= 2 * len(TEXTS)
    assert all(zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] for r in rows)


def test_near_duplicates_equal_all_pairs(docs):
    sets = {}
    for i, t in TEXTS.items():
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates.near_duplicate_groups(docs, shingle=4).collect()
    assert {r["id"]: (r["n_shingles"], r["component"]) for r in rows} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_pairs_at_the_threshold_are_found(spark):
    # 20,000 pairs of made-up word sets that share 40 of 50 words
    words_ = [F.concat(F.lit(f"w{k}x"), F.when(F.lit(k < 40), F.col("id") % 20_000).otherwise(F.col("id"))) for k in range(45)]
    pairs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *words_).alias("text"))
    found = near_duplicates.near_duplicate_groups(pairs, shingle=1)
    assert found.filter(F.col("component") != F.col("id") % 20_000).count() == 0


def test_pairs_in_a_crowded_node_are_found(spark, monkeypatch):
    # made-up pages of one template: all share 16 of 28 words, and only pairs share 25
    monkeypatch.setattr(near_duplicates, "BRANCHINGS", ())
    common = [F.lit(f"common{k}") for k in range(16)]
    own = [F.concat(F.lit(f"w{k}x"), F.when(F.lit(k < 9), F.col("id") % 2000).otherwise(F.col("id"))) for k in range(12)]
    pairs = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *common, *own).alias("text"))
    found = near_duplicates.near_duplicate_groups(pairs, shingle=1)
    assert found.filter(F.col("component") != F.col("id") % 2000).count() == 0


def test_large_family_is_one_group(spark):
    # made-up near copies: more than one task compares at once, each with its own word
    rows = [(i, BASE.replace("word30 ", f"own{i} ")) for i in range(700)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.select("component").distinct().count() == 1


def test_ids_tied_by_many_links_keep_the_links_that_connect_them(spark):
    ids = spark.range(0, 120, 1, 2)
    links = ids.crossJoin(ids.withColumnRenamed("id", "b")).filter("id < b and id % 3 = b % 3").withColumnRenamed("id", "a")
    few = components.spanning_links(links.coalesce(2))
    assert few.count() <= 2 * 117
    found = components.connected_components(links).collect()
    assert len(found) == 120 and all(r["component"] == r["id"] % 3 for r in found)


def test_pages_of_one_template_are_not_compared(spark, monkeypatch):
    # made-up pages: 165 words of a template and 35 of their own, so any two are 70% alike; every tenth has a near copy
    compared = []
    confirm = near_duplicates._confirmed_links

    def counted(texts, shingle, percent):
        compared.append(texts.count())
        return confirm(texts, shingle, percent)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", counted)
    template = " ".join(f"t{k}" for k in range(165))
    for n in (1000, 2000):
        own = [" ".join(f"p{i}x{k}" for k in range(35)) for i in range(n)]
        rows = [(i, f"{template} {own[i]}") for i in range(n)] + [(n + i, f"{template} {own[i]} more") for i in range(0, n, 10)]
        compared.clear()
        found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), shingle=1).collect()
        assert {r["id"]: r["component"] for r in found} == {i: i % n for i, _ in rows}
        assert sum(compared) == 2 * n // 10


def test_repeated_passages_equal_plain_windows(docs):
    first = {}
    for i in sorted(TEXTS):
        w = words(TEXTS[i])
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    expected = {}
    for i, t in TEXTS.items():
        w = words(t)
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(k, k + 13)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        expected[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    rows = repeated_passages.without_repeated_passages(docs, keep_layout=False).collect()
    assert {r["id"]: (r["n_words"], r["n_removed"], hashlib.sha256(r["text"].encode()).hexdigest()) for r in rows} == expected
    assert rows[0]["rest"]["id"] == "clash"
    assert repeated_passages.without_repeated_passages(docs.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    held_out = languages.id_remainder("doc_id") == 0
    model = languages.fit_languages(docs.filter(~held_out))
    rows = languages.identified_languages(docs.filter(held_out), model).select("row.*", "lang_pred", "score").collect()
    known = [r for r in rows if r["lang"] and r["text"]]
    assert sum(r["lang"] == r["lang_pred"] for r in known) >= 0.97 * len(known)
    assert all(r["lang_pred"] == "und" and r["score"] == 0 for r in rows if not r["text"])
    nothing = languages.fit_languages(docs.limit(0))
    assert languages.identified_languages(docs.limit(3), nothing).select("lang_pred").distinct().collect()[0][0] == "und"


def test_class_model_beats_word_frequencies(spark, data_root, docs):
    corpus = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = languages.id_remainder("doc_id") == 1
    rows = class_model.document_scores(corpus, ~held_out).withColumn("held_out", languages.id_remainder("id") == 1)
    total = rows.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > total[1]
    odd = {r["id"]: r for r in class_model.document_scores(docs, F.lit(True)).collect()}
    assert {i: r["n_tokens"] for i, r in odd.items()} == {i: len(words(t)) + 1 for i, t in TEXTS.items()}
    assert all(r["n_known"] == r["n_tokens"] for r in odd.values())


def test_classes_are_learned_from_places_of_words(spark):
    # made-up texts without their words: places among five frequent words, and one rarer word
    word = np.arange(1, 6, dtype=np.int64) << 8
    places = np.tile(np.array([1, 2, 3, -1 - 7, 0], np.int32), 50)
    rows = [(bytearray(places.tobytes()), [9 << 8 | 7] * 50)] * 4
    texts = spark.createDataFrame(rows, "places binary, rare array<long>").repartition(2)
    classes, bigrams = class_model.word_classes(texts, word, np.array([0, 1, 2]))
    assert bigrams.sum() == 1000
    near = class_model._reassigned(texts, classes, bigrams, frequent=True)
    assert {r["word"]: r["n"] for r in near.collect()} == {w << 8: 200 for w in range(1, 5)}
    near = class_model._reassigned(texts, classes, bigrams, frequent=False)
    assert [(r["word"], r["n"]) for r in near.collect()] == [(9 << 8 | 7, 200)]


def test_rarer_words_of_equal_endings_get_their_own_classes(spark, monkeypatch):
    # made-up words with one ending: 3,000 that stand first in a pair and 3,000 that stand second
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(f"a{x}xx b{y}xx" for x, y in rng.integers(0, 3000, (20, 2)))) for i in range(3000)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r["id"]: r["score"] - r["base_score"] for r in class_model.document_scores(texts, F.lit(True)).collect()}
    assert sum(scores.values()) >= 0.25 * 41 * len(rows)  # knowing the half of the words that can follow gives 0.3 a word
    monkeypatch.setattr(class_model, "FREQUENT", 2000)
    joined = {r["id"]: r["score"] - r["base_score"] for r in class_model.document_scores(texts, F.lit(True)).collect()}
    assert sum(joined.values()) >= 0.25 * 41 * len(rows)


def test_searches_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(900, 8)).astype(np.float32)
    x[5] = x[6] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1001, [None] * 8), (1002, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = np.floor(x.astype(np.float64) * 1024).astype(np.int64)
    expected = []
    for q in range(0, 900, 100):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:10]
        expected += [(q, r + 1, int(i), int(scores[i])) for r, i in enumerate(best)]
    assert sorted(map(tuple, exact_search.exact_nearest(table, F.col("id") % 100 == 0).collect())) == expected
    near = tree_search.tree_nearest(table, F.col("id") % 20 == 0).collect()
    wide = x.astype(np.float64)
    hits = 0
    for q in range(0, 900, 20):
        scores = wide @ wide[q]
        scores[q] = -np.inf
        hits += len({r["vec_id"] for r in near if r["query_id"] == q} & set(np.argsort(-scores)[:20].tolist()))
    assert hits >= 0.9 * len(near) and len(near) == 45 * 20
    assert tree_search.tree_nearest(table.limit(0), F.lit(True)).count() == 0


def test_a_query_is_moved_once_per_shard_however_many_leaves_it_visits(spark, monkeypatch):
    moved = []
    search = tree_search.nearest

    def weighed(queries, shards, *args, **kwargs):
        moved.append(queries.agg(F.sum(F.octet_length("query_matrix"))).first()[0])
        return search(queries, shards, *args, **kwargs)

    monkeypatch.setattr(tree_search, "nearest", weighed)
    monkeypatch.setattr(tree_search, "LEAF_ROWS", 10)
    x = np.random.default_rng(2).normal(size=(2000, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert tree_search.tree_nearest(table, F.col("id") % 20 == 0).count() == 100 * 20
    assert moved == [100 * 8 * 8]


def test_main_text_leaves_page_furniture_out():
    page = ("<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
            "<article><h1>Head &amp; line</h1><p>First\n  part<p>Second <b>part</b></p><script>var t='</p>'</script></article>"
            "<div id=comments><p>" + "A long reader comment. " * 20 + "</p></div><footer>&copy; me</footer>")
    assert main_text.main_text(page) == "Head & line\n\nFirst part\n\nSecond part"
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p") .replace("<p", "") == ""


def test_licence_notices(spark):
    rows = [(1, "text\nReleased under the MIT license!\nmore"), (2, None), (3, "the license of the software"), (4, "")]
    found = licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["id"], r["licence"], r["n_lines"]) for r in found] == [(1, "MIT", 1)]


def test_licence_notices_within_lines_and_across_them(spark):
    wrapped = {f"{i} {name}": "Some words before.\n" + textwrap.fill(text, 70) + "\nand after"
               for i, (name, text) in enumerate(licences.TEMPLATES)}
    rows = [*wrapped.items(), ("inline", "This tool was written by us. Released under the MIT License. Have fun with it, and tell us more."),
            ("two", "Licensed under CC BY 4.0.\nLicensed under CC BY 4.0."), ("terms", "This project is licensed under the terms of the MIT License")]
    found = licences.licence_notices(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    expected = {(i, i.split()[1], 1) for i in wrapped} | {("inline", "MIT", 1), ("two", "CC-BY-4.0", 2), ("terms", "MIT", 1)}
    assert {(r["id"], r["licence"], r["n_lines"]) for r in found} == expected


def test_main_text_survives_classes_quotes_and_size():
    words = "Some words of the article. " * 8
    article = f"<article><h1>Title here</h1><p>{words}</p></article>"
    side = "<div class='sidebar'><p>Recent posts</p></div>"
    pages = [f"<div class='layout has-sidebar'>{article}{side}</div>", article.replace("<article>", '<article class="post share-enabled">'),
             "<svg/>" + article, article.replace("<p>", '<p class="a"">'), f"<form>{article}</form>{side}",
             f"{article}<div class='related'><article><p>Another one</p></article></div>"]
    assert {main_text.main_text(p) for p in pages} == {f"Title here\n\n{words.strip()}"}
    began = time.process_time()
    long = main_text.main_text("".join(f"<div class={'sidebar' if i % 7 == 0 else 'x'}><p>{'word ' * (i % 60 + 1)}</p></div>" for i in range(8000)))
    assert long and time.process_time() - began < 5


def test_unlabelled_documents_pass_the_language_stage(spark, docs):
    unlabelled = docs.select("doc_id", "text", F.lit(None).cast("string").alias("lang"), "source")
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, "").count() == len(TEXTS)


def test_licences_of_similar_wording_are_told_apart(spark):
    free = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public License as "
            "published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version.")
    rows = [("AGPL-3.0", free.format("program", ":", "Affero ", ",", 3)), ("LGPL-2.1", free.format("library", ";", "Lesser ", ";", 2.1)),
            ("GPL-3.0", free.format("program", ":", "", ",", 3)), ("CC-BY-NC-ND-4.0", "Pictures are ours. Licensed under CC BY-NC-ND 4.0. Enjoy."),
            ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.")]
    found = licences.licence_notices(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r["id"], r["licence"], r["n_lines"]) for r in found) == sorted((i, i, 1) for i, _ in rows)
