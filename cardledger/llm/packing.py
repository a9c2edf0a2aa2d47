"""Packing documents into token sequences of fixed size.

Documents are tokenised in Spark tasks; only documents longer than a sequence are
cut. How lengths go together is decided from the length histogram (one count per
length, at most ``capacity`` of them): the configuration linear program is solved by
multiplicative weights, with a knapsack dynamic program that finds the configuration
of highest price, and its solution is rounded down. What rounding leaves is placed by
best fit, first into the gaps. The same histogram is also packed by best fit alone,
and the better plan is used. Pieces then find their places by their rank among the
pieces of equal length, so no task or driver ever holds the pieces.

A null text is an empty document: one end token. Repeated rows are packed as often as
they occur. An empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.tables import arrow_map, saved

END_ID = 0
PRICING_ROUNDS = 300
#: Printable ASCII, line feeds and Latin letters: both tokenizer libraries split these alike.
_PLAIN = re.compile(r"[\n -~¡-ɏ]*")


class TextEncoder:
    """Token ids of texts. No text or word is remembered, so memory doesn't grow with the texts met."""

    def __init__(self, tokenizer_json: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # bytes without a printable character of their own are written as characters from 256 on
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte[c] for c in token): i for token, i in
                 self.tokenizer.get_vocab(with_added_tokens=False).items() if token not in self.special}
        self.fast = tiktoken.Encoding(
            "byte-level", mergeable_ranks=ranks, special_tokens={},
            pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids."""
        if _PLAIN.fullmatch(text) and not any(s in text for s in self.special):
            ids = self.fast.encode_ordinary(text)
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> TextEncoder:
    return TextEncoder(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, id_col: str, text_col: str,
                 keep_ids: bool) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id, piece, start, length, ids_crc32`` and, if asked, ``ids``."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                at, piece, start, length, crc, ids = [], [], [], [], [], []
                for row, text in enumerate(part.column(1)):
                    tokens = encoder.encode(text.as_py() or "") + END_ID.to_bytes(4, "little")
                    n = len(tokens) // 4
                    begin, k = 0, 0
                    while begin < n:
                        size = (n - begin) % capacity or capacity
                        own = tokens[4 * begin:4 * (begin + size)]
                        at.append(row), piece.append(k), start.append(begin), length.append(size)
                        crc.append(zlib.crc32(own))
                        if keep_ids:
                            ids.append(np.frombuffer(own, "<i4"))
                        begin, k = begin + size, k + 1
                columns = [part.column(0).take(pa.array(at, pa.int64())), pa.array(piece, pa.int32()),
                           pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return arrow_map(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), encode, schema)


Pattern = tuple[tuple[int, int], ...]  # (length, number of pieces) in one sequence


def _dearest(prices: np.ndarray, capacity: int) -> dict[int, int]:
    """Knapsack by dynamic programming: the lengths of highest total price that fit together."""
    best = np.zeros(capacity + 1)
    last = np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        values = best[room - 1::-1] + prices[1:room + 1] if room > 1 else best[:1] + prices[1:2]
        k = int(values.argmax())
        if values[k] > best[room - 1]:
            best[room], last[room] = values[k], k + 1
        else:
            best[room] = best[room - 1]
    chosen: dict[int, int] = {}
    room = capacity
    while room > 0:
        if last[room]:
            chosen[int(last[room])] = chosen.get(int(last[room]), 0) + 1
            room -= int(last[room])
        else:
            room -= 1
    return chosen


def fractional_configurations(counts: np.ndarray, capacity: int, rounds: int = PRICING_ROUNDS) -> dict[Pattern, float]:
    """Nearly optimal fractional solution of the configuration program, by multiplicative weights."""
    present = counts > 0
    prices = np.where(present, np.arange(capacity + 1) / capacity, 0.0)
    covered = np.zeros(capacity + 1)
    used: dict[Pattern, float] = {}
    for _ in range(rounds):
        pattern = _dearest(prices, capacity)
        if not pattern:
            break
        amount = min(counts[n] / k for n, k in pattern.items())
        for n, k in pattern.items():
            covered[n] += amount * k / counts[n]
            prices[n] *= np.exp(-0.7 * amount * k / counts[n])
        key = tuple(sorted(pattern.items(), reverse=True))
        used[key] = used.get(key, 0.0) + amount
    # scale each pattern by its most covered length, so that none is used more often than it occurs
    return {p: x / max(1.0, *(covered[n] for n, _ in p)) for p, x in used.items()}


def best_fit(counts: np.ndarray, capacity: int, opened: dict[Pattern, int]) -> dict[Pattern, int]:
    """Place all lengths, longest first, where the least room is left; equal sequences are handled together."""
    by_room: dict[int, dict[Pattern, int]] = {}
    for pattern, n in opened.items():
        by_room.setdefault(capacity - sum(a * b for a, b in pattern), {})[pattern] = n
    for length in map(int, np.flatnonzero(counts)[::-1]):
        left = int(counts[length])
        while left:
            room = min((r for r in by_room if r >= length), default=None)
            if room is None:
                fit = capacity // length
                full, rest = divmod(left, fit)
                for n, k in ((full, fit), (1, rest)):
                    if n and k:  # besides equal sequences that were opened before
                        same = by_room.setdefault(capacity - k * length, {})
                        same[((length, k),)] = same.get(((length, k),), 0) + n
                break
            pattern, n = by_room[room].popitem()
            fit = min(room // length, left)
            filled = min(n, left // fit)
            if n > filled:
                by_room[room][pattern] = n - filled
            if not by_room[room]:
                del by_room[room]
            same = by_room.setdefault(room - fit * length, {})
            grown = (*pattern, (length, fit))
            same[grown] = same.get(grown, 0) + filled
            left -= fit * filled
    out: dict[Pattern, int] = {}
    for same in by_room.values():
        for pattern, n in same.items():
            out[pattern] = out.get(pattern, 0) + n
    return out


def packing_plan(counts: np.ndarray, capacity: int) -> dict[Pattern, int]:
    """How often each pattern of lengths is used, so that every counted piece has its place."""
    whole = {((capacity, 1),): int(counts[capacity])} if counts[capacity] else {}
    rest = counts.copy()
    rest[capacity] = 0
    plain = best_fit(rest, capacity, {})
    opened: dict[Pattern, int] = {}
    left = rest.copy()
    for pattern, x in sorted(fractional_configurations(rest, capacity).items(), key=lambda p: -p[1]):
        n = min([int(x), *(int(left[length]) // k for length, k in pattern)])
        if n:
            opened[pattern] = n
            for length, k in pattern:
                left[length] -= n * k
    rounded = best_fit(left, capacity, opened)
    return whole | min(plain, rounded, key=lambda p: sum(p.values()))


def _places(plan: dict[Pattern, int]) -> np.ndarray:
    """Per pattern and length: length, first rank, rank after the last, pieces a sequence, first sequence, first offset."""
    rank: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, n in plan.items():
        offset = 0
        for length, k in pattern:
            first = rank.get(length, 0)
            rank[length] = first + n * k
            rows.append((length, first, rank[length], k, sequence, offset))
            offset += length * k
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 6)


def packed_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, id_col: str = "doc_id",
                     text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Each piece with its ``sequence_id`` and gapless ``offset``; ``keep_ids`` adds the token ids themselves."""
    pieces = saved(token_pieces(docs, tokenizer_file, capacity, id_col, text_col, keep_ids), "token-pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # one row per length
        counts[length] = n
    places = _places(packing_plan(counts, capacity))
    # ranks among pieces of equal length, counted in shares so that a common length is not one group
    shares = 64 + int(counts.sum() // 1_000_000)
    rows = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shares_before = (rows.groupBy("length", "share").count()
                     .select("length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")))
    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece")
    ranked = (rows.withColumn("rank", F.row_number().over(within)).join(shares_before, ["length", "share"])
              .withColumn("rank", F.col("earlier") + F.col("rank") - 1))

    # a join, not Python: the token ids are the bulk of a piece and stay where they are
    columns = ["length", "first", "end", "each", "sequence", "begin"]
    table = docs.sparkSession.createDataFrame(pa.table({c: places[:, i] for i, c in enumerate(columns)}))
    turn = F.col("rank") - F.col("first")
    return (ranked.join(F.broadcast(table), "length").where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end")))
            .select(*pieces.columns, (F.col("sequence") + F.floor(turn / F.col("each"))).alias("sequence_id"),
                    (F.col("begin") + turn % F.col("each") * F.col("length")).alias("offset")))
