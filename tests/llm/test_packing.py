"""Packed pieces keep their token ids, placing them keeps the ids out of Python, and encoding texts keeps no memory."""

import tracemalloc
from pathlib import Path

from pyspark.sql import functions as F

from cardledger.llm.packing import TextEncoder, packed_documents
from cardledger.llm.queries import tokenizer_file


def test_ids_stay_out_of_python(spark):
    rows = [(1, "one two three " * 30), (1, "one two three " * 30), (2, None), (3, "four five")]
    packed = packed_documents(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_file(), capacity=50, keep_ids=True)
    assert "MapInArrow" not in packed._jdf.queryExecution().executedPlan().toString()
    found = packed.orderBy("sequence_id", "offset").collect()
    assert sum(r["doc_id"] == 1 and r["piece"] == 0 for r in found) == 2
    ends = {}
    for r in found:
        assert len(r["ids"]) == r["length"] and r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 50
    assert packed.where(F.col("doc_id") == 2).count() == 1


def test_encoder_keeps_nothing_of_the_texts_it_met():
    encoder = TextEncoder(Path(tokenizer_file()).read_text(encoding="utf-8"))
    encoder.encode("a first text")
    tracemalloc.start()
    for i in range(300):
        encoder.encode(" ".join(f"w{i}x{k}" for k in range(100)))
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 200_000
