"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by user and assistant
turns in alternation, each with a text that ends in ``.``, ``!`` or ``?``. Roles count by
their first letter. Each turn's first fault counts: ``blank`` (no text), ``duplicate``
(role and text stood earlier in the conversation), ``truncated`` (another last character).

| edit | letter | cost |
| --- | --- | --- |
| keep a turn | K | 0, and 5 if it is truncated |
| change its role to user or assistant | R | 1, and 5 if it is truncated |
| delete it; blank and duplicate turns must go | D | 2 |
| insert an empty user or assistant turn | I | 5 |

Of all cheapest edits, those whose letters come first in ASCII order are taken.

Turns are ordered by turn number (null first), role and text, and stored once with their
place. Faults and roles then take one character a turn, in blocks of consecutive turns.
A backward pass stores the least cost to the end, for each state, at the end of each block
only. A forward pass computes a block's costs anew from there and writes its edits. So a
task holds one block at a time, however long a conversation is.

Null roles and texts count as empty. Repeated rows are duplicates. Rows without a
conversation are left out. An empty table gives empty results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.tables import arrow_map, saved

_SPACE = r"\x20\x09-\x0D"
#: A block holds up to 2**BLOCK_BITS turns of a conversation.
BLOCK_BITS = 12

# States: 0 nothing yet, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
_AFTER = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "o": {}}
_NEEDED = {0: "U", 1: "U", 2: "A", 3: "U"}   # role that an inserted or changed turn gets
_NEXT = {0: 2, 1: 2, 2: 3, 3: 2}             # state after it
_AT_END = (0, 10, 5, 0)
# One character a turn: the role's initial ("o" for others), a capital if the turn is truncated, a digit if it must go.
_MUST_GO = {"s": "1", "u": "2", "a": "3", "o": "4"}
_ROLE = {c: r for r in "suao" for c in (r, r.upper(), _MUST_GO[r])}


def ordered_turns(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """Store ``id, turn, role, text, at``: ``at`` grows along each conversation, without gaps inside a block."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    turns = rows.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"), text.alias("text"))
    # a long conversation spreads over several partitions
    dealt = turns.repartitionByRange("id", "turn", "role", F.substring("text", 1, 32))
    return saved(dealt.sortWithinPartitions("id", "turn", "role", "text").withColumn("at", F.monotonically_increasing_id()), "turns")


def faults(turns: DataFrame) -> DataFrame:
    """``id, turn, at, fault, code`` of ordered turns; ``code`` is one character for role and fault."""
    narrow = turns.select("id", "turn", "at", "role", F.sha2("text", 256).alias("digest"),
                          F.regexp_extract("text", f"([^{_SPACE}])[{_SPACE}]*$", 1).alias("last"),
                          F.substring("role", 1, 1).alias("initial"))
    firsts = narrow.groupBy("id", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), F.translate(role, "suao", "1234"))
            .when(F.col("fault") == "truncated", F.upper(role)).otherwise(role))
    return narrow.join(firsts, "at", "left").withColumn("fault", fault).select("id", "turn", "at", "fault", code.alias("code"))


@lru_cache(maxsize=None)
def _costs_before(code: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost to the end from before a turn, for each state, less a common amount."""
    before = [min(cost for cost, _, _ in _choices(code, state, after)) for state in range(4)]
    for _ in range(3):  # turns may be inserted before it
        before = [min(before[s], 5 + before[_NEXT[s]]) for s in range(4)]
    return tuple(before)


def _choices(code: str, state: int, after: tuple[int, ...]) -> list[tuple[int, str, int]]:
    """Cost to the end, edit and next state of each way to treat a turn, in ASCII order of the edits' letters."""
    choices = [(2 + after[state], "D", state)]
    if code not in "1234":
        price, role = 5 * code.isupper(), _ROLE[code]
        if state in _AFTER[role]:
            choices.append((price + after[_AFTER[role][state]], "K", _AFTER[role][state]))
        choices.append((price + 1 + after[_NEXT[state]], _NEEDED[state].lower(), _NEXT[state]))
    return choices


@lru_cache(maxsize=None)
def _edits(code: str, state: int, after: tuple[int, ...]) -> tuple[str, int, int]:
    """Edits of one turn and before it, the state after them and their cost."""
    before, done, cost = _costs_before(code, after), "", 0
    while True:
        tight = [c for c in _choices(code, state, after) if c[0] == before[state]]
        insert = before[state] == 5 + before[_NEXT[state]]
        if tight and (tight[0][1] == "D" or not insert):
            total, edit, following = tight[0]
            return done + edit, following, cost + total - after[following]
        done, state, cost = done + _NEEDED[state], _NEXT[state], cost + 5


def _lowered(costs: tuple[int, ...]) -> tuple[int, ...]:
    least = min(costs)
    return tuple(c - least for c in costs)


def _checkpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each block the costs at its end; blocks come last first."""
    conversation, costs = None, _AT_END
    for batch in batches:
        ends, last = [], []
        for key, codes in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            last.append(key != conversation)
            if key != conversation:
                conversation, costs = key, _AT_END
            ends.append(list(costs))
            for code in reversed(codes):
                costs = _lowered(_costs_before(code, costs))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ends, pa.list_(pa.int64())), pa.array(last)],
                                         names=["id", "at", "codes", "costs", "last"])


def _block_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of each turn of a block, their cost, and the turns whose role may not follow the one before."""
    conversation, state, previous = None, 0, ""
    for batch in batches:
        out = []
        for key, codes, costs, last in zip(*(batch.column(c).to_pylist() for c in ("id", "codes", "costs", "last"))):
            if key != conversation:
                conversation, state, previous = key, 0, ""
            after = [tuple(costs)]
            for code in reversed(codes[1:]):
                after.append(_lowered(_costs_before(code, after[-1])))
            edits, total, illegal = [], 0, 0
            for code in codes:
                edit, state, cost = _edits(code, state, after.pop())
                edits.append(edit)
                total += cost
                illegal += previous != "" and previous + _ROLE[code] not in ("su", "ua", "au")
                previous = _ROLE[code]
            while last and state in (1, 2):
                edits[-1] += _NEEDED[state]
                state, total = _NEXT[state], total + 5
            out.append((edits, total, illegal))
        edits, total, illegal = zip(*out) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(edits, pa.list_(pa.string())), pa.array(total, pa.int64()), pa.array(illegal, pa.int64())],
            names=["id", "at", "edits", "cost", "illegal"])


def cheapest_edits(faulty: DataFrame) -> DataFrame:
    """``id, at, edits, cost, illegal`` per block of turns; ``edits[i]`` belongs to the turn at ``at + i``.

    Letters of an edit: ``D`` delete, ``K`` keep, ``u`` and ``a`` change the role to user or
    assistant, ``U`` and ``A`` insert such a turn.
    """
    kind = faulty.schema["id"].dataType.simpleString()
    turns = F.array_sort(F.collect_list(F.struct("at", "code")))  # a block's turns
    blocks = (faulty.groupBy("id", F.shiftright("at", BLOCK_BITS).alias("block"))
              .agg(F.min("at").alias("at"), F.concat_ws("", F.transform(turns, lambda t: t["code"])).alias("codes")).drop("block"))
    ends = arrow_map(blocks.repartition("id").sortWithinPartitions("id", F.desc("at")), _checkpoints,
                     f"id {kind}, at long, codes string, costs array<long>, last boolean")
    return saved(arrow_map(ends.sortWithinPartitions("id", "at"), _block_edits,
                           f"id {kind}, at long, edits array<string>, cost long, illegal long"), "turn-edits")


def repaired_turns(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """``id, at, place, role, text``: the turns of the repaired conversations, in order of ``at`` and ``place``."""
    each = edits.select("at", F.posexplode("edits").alias("i", "edit")).select((F.col("at") + F.col("i")).alias("at"), "edit")
    role = {"U": F.lit("user"), "A": F.lit("assistant"), "u": F.lit("user"), "a": F.lit("assistant")}
    letter = F.col("letter")
    new_role = F.coalesce(*[F.when(letter == k, v) for k, v in role.items()], "role")
    return (turns.join(each.filter("edit != 'D'"), "at").select("id", "at", "role", "text", F.posexplode(F.split("edit", "")).alias("place", "letter"))
            .filter("letter NOT IN ('', 'D')")
            .select("id", "at", "place", new_role.alias("role"), F.when(letter.isin("U", "A"), "").otherwise(F.col("text")).alias("text")))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's ``role:text`` lines, one turn in memory at a time."""
    conversation, digest = None, None
    for batch in batches:
        keys, sums = [], []
        for key, line in zip(batch.column(0), batch.column(1)):
            key = key.as_py()
            if digest is None or key != conversation:
                if digest is not None:
                    keys.append(conversation)
                    sums.append(digest.hexdigest())
                conversation, digest = key, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(line.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.field(0).type), pa.array(sums, pa.string())], names=["id", "sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([conversation], batch.schema.field(0).type), pa.array([digest.hexdigest()])], names=["id", "sha256"])


def repair_report(rows: DataFrame, **columns: str) -> DataFrame:
    """One row per conversation with its faults and its repair.

    ``id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256``: ``gaps``
    counts the turn numbers missing between the first and the last, ``illegal`` the turns
    whose role may not follow the one before, ``audit`` holds the edits' letters in order, and
    the digest is that of the repaired ``role:text`` lines. ``columns`` are those of
    ``ordered_turns``.
    """
    turns = ordered_turns(rows, **columns)
    faulty = saved(faults(turns), "turn-faults")
    edits = cheapest_edits(faulty)
    counts = faulty.groupBy("id", "turn").agg(*[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    counts = counts.groupBy("id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")])
    letters = F.translate(F.concat_ws("", "edits"), "UAua", "IIRR")
    parts = F.array_sort(F.collect_list(F.struct("at", letters.alias("letters"))))  # one entry per block
    repairs = edits.groupBy("id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
                                      F.concat_ws("", F.transform(parts, lambda p: p["letters"])).alias("audit"))
    lines = repaired_turns(turns, edits).select("id", "at", "place", F.concat_ws(":", "role", "text").alias("line"))
    lines = lines.repartition("id").sortWithinPartitions("id", "at", "place").select("id", "line")
    kind = rows.schema[columns.get("id_col", "conv_id")].dataType.simpleString()
    digests = arrow_map(lines, _digests, f"id {kind}, sha256 string")
    return (counts.join(repairs, "id").join(digests, "id", "left")
            .withColumn("repaired_sha256", F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256))).drop("sha256"))
