"""Language-model scores from word classes (a Brown class bigram model).

A word's probability is that of its class after the class before it, times that of
the word within its class. Exchange clustering of the ``VOCABULARY`` most frequent words,
and of groups of rarer words with equal endings, gives the first classes. Then every
frequent word moves by itself to the class that makes its neighbours most probable, all at
once in Spark tasks, as long as the class bigrams become more informative. Last, every
other word that occurs ``LEAST_COUNT`` times or more gets its class in the same way. Words
seen less often, and unseen ones, keep the class of their ending.

Texts are tokenised twice: to count words, and to write each text as the places of its
words among the frequent ones. Word bigrams are never stored: tasks read those places again
and count, for each word, the classes beside it; a task sends each frequent word once. Only data of bounded size reach the driver: at most ``FREQUENT`` words
with their classes, the bigrams of the first clustering and those of classes. Classes and
counts of rarer words stay in a table, which scoring joins with the rare words of each
document.

Words are hashed to 64 bits; the lowest eight name the ending. A-Z count as a-z. Every
text ends with an end token; null texts hold nothing else. An empty table gives an
empty result, and without training texts every word is unknown.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.tables import arrow_map, offsets_of, saved, slices, whole_groups
from cardledger.llm.words import mix, words_of

CLASSES = 24
VOCABULARY = 1000
FREQUENT = 200_000
ENDINGS = 256
SWEEPS = 6
LEAST_COUNT = 3
SLICE_BYTES = 2 << 20
REASSIGNMENTS = 2
#: Added to the class of a token whose word is not a frequent one, until its own class is known.
RARE = 128
END = int(mix(np.array([1], np.uint64)).astype(np.int64)[0] & ~0xFF)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens, with an end token after each text, and the texts' first tokens."""
    words = words_of(texts, fold_case=True)
    last = words.data[words.end - 1].astype(np.uint64) | np.uint64(32)
    before = words.data[np.maximum(words.end - 2, words.start)].astype(np.uint64) | np.uint64(32)
    ending = mix(last * np.uint64(256) + before) & np.uint64(0xFF)
    keys = ((words.hashes & ~np.uint64(0xFF)) | ending).astype(np.int64)
    n = len(words.first) - 1
    return np.insert(keys, words.first[1:], END), words.first + np.arange(n + 1)


def _word_counts(texts: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = np.concatenate([_tokens(part.column(0))[0] for part in slices(batch, 0, SLICE_BYTES)])
                keys, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n.astype(np.int64))], names=["word", "n"])

    return arrow_map(texts, count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _lookup(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key among the sorted ``known`` ones, and whether it is there."""
    if not len(known):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return at, known[at] == keys


def _packed(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """The values of all tokens, as one binary value a text."""
    return pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer((first * values.itemsize).astype(np.int32).tobytes()),
                                                               pa.py_buffer(values.tobytes())])


def _unpacked(packed: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Values of all tokens, and the texts' first tokens."""
    joined = b"".join(x.as_buffer() for x in packed)
    return np.frombuffer(joined, kind).copy(), offsets_of(packed) // np.dtype(kind).itemsize


def _in_places(docs: DataFrame, word: np.ndarray) -> DataFrame:
    """``id, learn, places, rare`` of documents ``id, learn, text``.

    ``places`` holds each token's place among the frequent words ``word``. Other words have
    ``-1 - ending`` there, which counts from the end of a table, and their keys are in ``rare``.
    """
    id_type = docs.schema["id"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 2, SLICE_BYTES):
                keys, first = _tokens(part.column(2))
                at, found = _lookup(keys, word)
                places = np.where(found, at, -1 - (keys & 0xFF)).astype(np.int32)
                rare = np.concatenate(([0], np.cumsum(~found)))[first].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), _packed(places, first), pa.ListArray.from_arrays(pa.array(rare), pa.array(keys[~found]))],
                    names=["id", "learn", "places", "rare"])

    return arrow_map(docs, place, f"id {id_type}, learn boolean, places binary, rare array<long>")


def _bigrams(texts: DataFrame, items_of: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """How often each item follows each other item within a text; the end comes before a text's first word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for batch in batches:
            for part in slices(batch, 0, SLICE_BYTES):
                items = items_of(part.column(0))
                if len(items):
                    pairs += np.bincount(np.roll(items, 1) * size + items, minlength=size * size)
        held = np.flatnonzero(pairs)
        for low in range(0, len(held), 100_000):
            own = held[low:low + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(pairs[own])], names=["pair", "n"])

    rows = arrow_map(texts, count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size * size)
    out[rows.column("pair").to_numpy()] = rows.column("n").to_numpy()
    return out.reshape(size, size)


def _entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(bigrams: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Move each item to the class that makes the class bigrams most informative, until none moves."""
    size = len(bigrams)
    order = np.argsort(-bigrams.sum(axis=1), kind="stable")
    own = np.empty(size, np.int64)
    own[order] = np.arange(size) % classes
    member = np.eye(classes)[own]
    counts = member.T @ bigrams @ member
    for _ in range(sweeps):
        moved = False
        for i in order:
            after, before, self_ = bigrams[i] @ member, bigrams[:, i] @ member, bigrams[i, i]
            if not after.any() and not before.any():
                continue
            old = own[i]
            after[old] -= self_
            before[old] -= self_
            counts[old] -= after
            counts[:, old] -= before
            counts[old, old] -= self_
            rows, columns = counts + after, counts + before[:, None]
            both = np.diag(counts) + after + before + self_
            gain = (_entropy(rows) - _entropy(counts)).sum(axis=1) + (_entropy(columns) - _entropy(counts)).sum(axis=0)
            gain += _entropy(both) + _entropy(np.diag(counts)) - _entropy(np.diag(rows)) - _entropy(np.diag(columns))
            out, into = counts.sum(axis=1), counts.sum(axis=0)
            gain -= _entropy(out + after.sum() + self_) - _entropy(out) + _entropy(into + before.sum() + self_) - _entropy(into)
            new = int(gain.argmax())
            counts[new] += after
            counts[:, new] += before
            counts[new, new] += self_
            if new != old:
                moved = True
                own[i] = new
                member[i, old], member[i, new] = 0, 1
        if not moved:
            break
    return own


def _information(bigrams: np.ndarray) -> float:
    return _entropy(bigrams).sum() - _entropy(bigrams.sum(axis=0)).sum() - _entropy(bigrams.sum(axis=1)).sum()


class Classes(NamedTuple):
    """Classes of the frequent words, sorted, and of the endings that stand for all others."""

    word: np.ndarray
    of_word: np.ndarray
    of_ending: np.ndarray

    def of(self, places: np.ndarray) -> np.ndarray:
        """The class of every token."""
        return np.concatenate((self.of_word, self.of_ending[::-1]))[places]


def _reassigned(texts: DataFrame, classes: Classes, bigrams: np.ndarray, frequent: bool) -> DataFrame:
    """``word, n, class``: the class that makes a word's neighbours most probable, of all frequent or all other words.

    Words that occur less than ``LEAST_COUNT`` times keep the class of their ending.
    """
    moves = np.log(bigrams + 0.5)
    after, before = (moves - np.log(bigrams.sum(axis=1) + 1)[:, None]).T, moves - np.log(bigrams.sum(axis=0) + 1)[None, :]
    gains = np.concatenate((after, before))
    slots = 2 * CLASSES  # classes after the word, then classes before it

    def near_words(words: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        """One row a word: how often each slot is beside it, as ``times * slots + slot``; ``pairs`` ascend."""
        at, slot = np.divmod(pairs, slots)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        near = _packed(times.astype(np.int64) * slots + slot, np.append(first, len(at)))
        return pa.RecordBatch.from_arrays([pa.array(words[at[first]], pa.int64()), near], names=["word", "near"])

    def beside_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(len(classes.word) * slots, np.uint32)
        for batch in batches:
            for part in slices(batch, 0, SLICE_BYTES):
                places = _unpacked(part.column(0), np.int32)[0].astype(np.int64)
                own, wanted = classes.of(places), places >= 0
                at = places[wanted] * slots
                np.add.at(times, at + np.roll(own, -1)[wanted], np.uint32(1))
                np.add.at(times, at + CLASSES + np.roll(own, 1)[wanted], np.uint32(1))
        step = 20_000 * slots
        for low in range(0, len(times), step):
            pairs = low + np.flatnonzero(times[low:low + step])
            if len(pairs):
                yield near_words(classes.word, pairs, times[pairs])

    def beside_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0, SLICE_BYTES):
                places = _unpacked(part.column(0), np.int32)[0]
                own, wanted = classes.of(places), places < 0
                words, at = np.unique(part.column(1).flatten().to_numpy(), return_inverse=True)
                beside = np.concatenate((at * slots + np.roll(own, -1)[wanted], at * slots + CLASSES + np.roll(own, 1)[wanted]))
                if len(beside):
                    yield near_words(words, *np.unique(beside, return_counts=True))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "word"):
            words, row = np.unique(table.column("word").to_numpy(), return_inverse=True)
            near, first = _unpacked(table.column("near").combine_chunks(), np.int64)
            times, slot = np.divmod(near, slots)
            held = np.bincount(np.repeat(row, np.diff(first)) * slots + slot, times, len(words) * slots).reshape(-1, slots)
            n = held[:, :CLASSES].sum(axis=1)
            own = np.where(n >= LEAST_COUNT, (held @ gains).argmax(axis=1), classes.of_ending[words & 0xFF])
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n.astype(np.int64)), pa.array(own.astype(np.int32))],
                                             names=["word", "n", "class"])

    columns, count = (["places"], beside_frequent) if frequent else (["places", "rare"], beside_others)
    near = arrow_map(texts.select(*columns), count, "word long, near binary").repartition("word").sortWithinPartitions("word")
    return arrow_map(near, assign, "word long, n long, class int")


def word_classes(texts: DataFrame, word: np.ndarray, vocabulary: np.ndarray) -> tuple[Classes, np.ndarray]:
    """Classes of the frequent words ``word`` (sorted) and of endings, and the class bigrams.

    ``texts`` have their ``places``. The words at the places ``vocabulary`` are clustered one by one.
    """
    items = Classes(word, len(vocabulary) + (word & 0xFF), len(vocabulary) + np.arange(ENDINGS))
    items.of_word[vocabulary] = np.arange(len(vocabulary))

    def bigrams_of(classes: Classes, size: int) -> np.ndarray:
        return _bigrams(texts.select("places"), lambda part: classes.of(_unpacked(part, np.int32)[0]), size)

    pairs = bigrams_of(items, len(vocabulary) + ENDINGS)
    class_of = exchange_classes(pairs)
    classes = Classes(word, class_of[items.of_word], class_of[len(vocabulary):])
    member = np.eye(CLASSES)[class_of]
    bigrams = member.T @ pairs @ member
    for _ in range(REASSIGNMENTS):
        found = _reassigned(texts, classes, bigrams, frequent=True).select("word", "class").toArrow()
        order = np.argsort(found.column("word").to_numpy())
        moved = classes._replace(of_word=found.column("class").to_numpy()[order].astype(np.int64))
        moved_bigrams = bigrams_of(moved, CLASSES)
        if _information(moved_bigrams) <= _information(bigrams):
            break
        classes, bigrams = moved, moved_bigrams
    return classes, bigrams


def document_scores(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_tokens, n_known, train_tokens, base_score, score`` per document.

    ``training`` says from which rows to learn. ``base_score`` is the log10 probability
    under smoothed word frequencies alone, ``score`` that under the class model.
    """
    counts = saved(_word_counts(docs.filter(training).select(F.col(text_col).alias("text"))), "word-counts")
    # the lowest count of which no more than FREQUENT words reach it
    least, held = 1 << 62, 0
    steps = counts.groupBy("n").count().orderBy(F.desc("n"))
    for n, words in steps.limit(FREQUENT).toLocalIterator():
        if held + words > FREQUENT:
            break
        least, held = n, held + words
    top = counts.filter(F.col("n") >= least).toArrow()
    word, n = (top.column(c).to_numpy().astype(np.int64) for c in ("word", "n"))
    order = np.argsort(word)
    word, n = word[order], n[order]
    told = F.coalesce(training, F.lit(False))
    placed = saved(_in_places(docs.select(F.col(id_col).alias("id"), told.alias("learn"), F.col(text_col).alias("text")), word)
                   .withColumn("row", F.monotonically_increasing_id()), "documents-in-places")
    texts = placed.filter("learn")
    classes, bigrams = word_classes(texts, word, np.sort(np.lexsort((word, -n))[:VOCABULARY]))
    others = saved(_reassigned(texts, classes, bigrams, frequent=False), "rarer-words")

    words_in = np.bincount(classes.of_word, minlength=CLASSES).astype(np.float64)
    tokens_in = np.bincount(classes.of_word, n, minlength=CLASSES)
    for own, words, tokens in others.groupBy("class").agg(F.count("*"), F.sum("n")).collect():
        words_in[own] += words
        tokens_in[own] += tokens
    all_words, all_tokens = int(words_in.sum()), int(tokens_in.sum())
    log_count = np.concatenate((np.log10(n + 0.5), np.zeros(ENDINGS)))
    id_type = placed.schema["id"].dataType.simpleString()
    columns = f"id {id_type}, learn boolean, n_tokens long, known long, counted double, classes binary"

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 3, SLICE_BYTES):
                places, first = _unpacked(part.column(3), np.int32)
                of = classes.of(places) + RARE * (places < 0)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array(np.diff(first)), pa.array(np.add.reduceat((places >= 0).astype(np.int64), first[:-1])),
                     pa.array(np.add.reduceat(log_count[places], first[:-1])), _packed(of.astype(np.uint8), first)],
                    names=["row", "id", "learn", "n_tokens", "known", "counted", "classes"])

    def put_in_place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 5, SLICE_BYTES):
                of, first = _unpacked(part.column(5), np.uint8)
                rare = np.flatnonzero(of >= RARE)
                of[rare] -= RARE
                more = part.column(6)
                at, own = np.divmod(more.flatten().to_numpy(), CLASSES)
                of[rare[np.repeat(np.searchsorted(rare, first[:-1]), pc.fill_null(pc.list_value_length(more), 0)) + at]] = own
                yield pa.RecordBatch.from_arrays([*part.columns[:5], _packed(of, first)],
                                                 names=["id", "learn", "n_tokens", "known", "counted", "classes"])

    looked_up = arrow_map(placed.select("row", "id", "learn", "places"), look_up, f"row long, {columns}")
    rare = (placed.select("row", F.posexplode("rare").alias("at", "word")).join(others, "word")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 0.5)).alias("more_counted"),
                                F.collect_list(F.col("at").cast("long") * CLASSES + F.col("class")).alias("more_classes")))
    whole = (looked_up.join(rare, "row", "left")
             .select("id", "learn", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("known"),
                     (F.col("counted") + F.coalesce("more_counted", F.lit(0.0))).alias("counted"), "classes", "more_classes"))
    whole = saved(arrow_map(whole, put_in_place, columns), "documents-in-classes")

    # the steps from class to class, counted with every word in its own class
    moves = _bigrams(whole.filter("learn").select("classes"), lambda part: _unpacked(part, np.uint8)[0].astype(np.int64), CLASSES) + 0.5
    step = np.log10(moves / moves.sum(axis=1, keepdims=True)) - np.log10(tokens_in + 0.5 * (words_in + 1))[None, :]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 4, SLICE_BYTES):
                of, first = _unpacked(part.column(4), np.uint8)
                # every text ends with the end token, so one also stands before each text
                total = np.add.reduceat(step[np.roll(of, 1), of], first[:-1])
                yield pa.RecordBatch.from_arrays([*part.columns[:4], pa.array(total)], names=["id", "n_tokens", "known", "counted", "classes"])

    unseen = (F.col("n_tokens") - F.col("known")) * float(np.log10(0.5))
    counted = F.col("counted") + unseen
    return (arrow_map(whole.drop("learn"), score, f"id {id_type}, n_tokens long, known long, counted double, classes double")
            .select("id", "n_tokens", F.col("known").alias("n_known"), F.lit(all_tokens).cast("long").alias("train_tokens"),
                    (counted - F.col("n_tokens") * float(np.log10(all_tokens + 0.5 * (all_words + 1)))).alias("base_score"),
                    (counted + F.col("classes")).alias("score")))
