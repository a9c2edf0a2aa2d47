"""Language identification with a string kernel.

The kernel of two texts is the number of character n-grams (one to three letters,
case folded, other characters as blanks) that occur in both, divided by the root of
the product of their own numbers: a blended-spectrum presence kernel. A Nyström map
over landmark texts turns it into features, on which kernel ridge regression fits one
output per language. A batch of texts is scored by matrix products.

N-grams are hashed to ``GRAMS`` places. The model is fitted on at most
``EXAMPLES`` labelled texts per language, ``LANDMARKS`` of them landmarks; whole texts
are read in both fitting and scoring.

Null texts and texts without letters are ``und`` with score 0, as are all texts when
no language was learned. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.tables import arrow_map, slices
from cardledger.llm.words import mix

UNDETERMINED = "und"
GRAMS = 8192
EXAMPLES = 400
LANDMARKS = 24
RIDGE = 1e-3
_LETTER = np.array([chr(c).isalpha() for c in range(0x250)])


class LanguageModel(NamedTuple):
    languages: list[str]
    landmarks: np.ndarray  # n-gram presence, divided by the root of the n-gram count
    weights: np.ndarray    # per landmark and language


def gram_presence(texts: list[str]) -> np.ndarray:
    """Which hashed n-grams each text has, as bytes 0 and 1."""
    padded = [f" {t.lower()}  " for t in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    low = codes < len(_LETTER)
    codes = np.where(low & ~_LETTER[np.where(low, codes, 0)], 32, codes).astype(np.uint64)
    row = np.repeat(np.arange(len(texts)), [len(t) for t in padded])
    out = np.zeros((len(texts), GRAMS), np.uint8)
    gram = np.zeros(len(codes), np.uint64)
    for n in (1, 2, 3):
        m = len(codes) - n + 1
        gram = gram[:m] * np.uint64(1_000_003) + codes[n - 1:] + np.uint64(1)
        place = ((gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(51)).astype(np.int64)
        out[row[:m], place % GRAMS] = 1
    return out


def _scaled(presence: np.ndarray) -> np.ndarray:
    x = presence.astype(np.float32)
    return x / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> LanguageModel:
    """Learn from the labelled rows of ``docs``, at most ``EXAMPLES`` a language, drawn by a hash of the id."""
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000_007)) / 1_000_000_007.0
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, 0.9 * EXAMPLES / n) if n > EXAMPLES else 1.0)).otherwise(share)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                bits = np.packbits(gram_presence(part.column(1).to_pylist()), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array([b.tobytes() for b in bits], pa.binary())], names=["id", "lang", "bits"])

    id_type = labelled.schema["id"].dataType.simpleString()
    rows = sorted(arrow_map(labelled.filter(draw <= share), present, f"id {id_type}, lang string, bits binary").collect())
    languages = sorted(counts)
    if not rows:
        return LanguageModel([], np.zeros((0, GRAMS), np.float32), np.zeros((0, 0), np.float32))
    by_language = {lang: [r for r in rows if r["lang"] == lang][:EXAMPLES] for lang in languages}
    examples = [r for own in by_language.values() for r in own]
    x = _scaled(np.unpackbits(np.frombuffer(b"".join(r["bits"] for r in examples), np.uint8).reshape(len(examples), -1), axis=1))
    first = np.cumsum([0, *(len(own) for own in by_language.values())])
    chosen = np.concatenate([np.arange(a, min(b, a + LANDMARKS)) for a, b in zip(first[:-1], first[1:])])
    landmarks = x[chosen]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    nystroem = vectors / np.sqrt(np.maximum(values, 1e-6))
    features = (x @ landmarks.T) @ nystroem
    own = np.array([[r["lang"] == lang for lang in languages] for r in examples], np.float64)
    balance = 1 / own.sum(axis=0)[own.argmax(axis=1)]  # every language counts alike
    weighted = features * balance[:, None]
    solved = np.linalg.solve(weighted.T @ features + RIDGE * np.eye(features.shape[1]), weighted.T @ own)
    return LanguageModel(languages, landmarks, (nystroem @ solved).astype(np.float32))


def identified_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` columns as the struct ``row``, with ``lang_pred`` and ``score`` (0 to 1)."""
    names = docs.columns
    text = F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), text.alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (p.slice(i, 256) for p in slices(batch, 1) for i in range(0, p.num_rows, 256)):
                texts = part.column(1)
                lang, best = [UNDETERMINED] * len(texts), np.zeros(len(texts))
                known = np.flatnonzero(texts.is_valid().to_numpy(zero_copy_only=False))
                if len(known) and model.languages:
                    x = _scaled(gram_presence(texts.take(pa.array(known)).to_pylist()))
                    outputs = (x @ model.landmarks.T) @ model.weights
                    top = outputs.argmax(axis=1)
                    best[known] = np.clip(outputs[np.arange(len(known)), top], 0, 1)
                    for i, k in zip(known, top):
                        lang[i] = model.languages[k]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(lang, pa.string()), pa.array(best)], names=["row", "lang_pred", "score"])

    schema = rows.select("row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return arrow_map(rows, score, schema)


def id_remainder(id_col: str, modulus: int = 5) -> Column:
    """A fixed fold of each document, from the checksum of its id."""
    return F.crc32(F.col(id_col).cast("string")) % modulus
