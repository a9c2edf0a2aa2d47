"""Near-duplicate groups by a chosen-path similarity join on word shingles.

Documents with the same shingle set collapse to one representative. Each
representative gets a signature of minwise shingles. Independent trees divide the
representatives: a node holds those that agree on the minwise shingles chosen along
its path, and only nodes above ``NODE_ROWS`` branch further, by as many chosen
shingles as ``BRANCHINGS`` says for each level. Two sets of similarity 0.8 stay together
in a tree with probability 0.8, or 0.76 where all levels are needed, and their signatures
differ too much for a comparison in 3 of a million cases. Together, eight trees miss about
one such pair in 50,000.

Small nodes are compared exhaustively by signature, which gives families of
plausibly similar documents. A node that stays large is kept together as it is. Links are then confirmed on full shingle sets within
each family. A family too large for one task is first divided again by the rarest
shingles of its members, which similar texts must share: pages of one template that are
not similar enough fall apart here, without being compared. What stays large (thousands
of copies, each changed a little) is compared in three random divisions into blocks.
Documents that these leave outside the family's largest component are compared with the
whole family, so no link between components is missed.

Texts without words have an empty set and link with nothing; so do null texts.
Repeated rows get equal results. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.components import connected_components, roots
from cardledger.llm.tables import arrow_map, rows_that_may_match, saved, slices, whole_groups
from cardledger.llm.words import mix, shingles_of, words_of

SIGNATURE = 128
TREES = 8
BRANCHINGS = (2, 2)
NODE_ROWS = 256
DIVISIONS = 3
#: About so many members of a large family show which of its shingles are common.
SAMPLE = 32
#: Agreement of two signatures below this rules out a similarity of 0.8 (over four standard errors).
MARGIN = 0.17
_FACTORS = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1)


def _sets_of(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and where each text's set begins."""
    words = words_of(texts, fold_case=True)
    runs, first = shingles_of(words.hashes, words.first, shingle)
    sets = [np.unique(runs[a:b]) for a, b in zip(first[:-1], first[1:])]
    sizes = np.array([len(s) for s in sets], np.int64)
    return (np.concatenate(sets) if sets else runs), np.concatenate(([0], np.cumsum(sizes)))


def _signatures(docs: DataFrame, shingle: int) -> DataFrame:
    id_type = docs.schema["id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                values, first = _sets_of(part.column(1), shingle)
                size = np.diff(first)
                full = np.flatnonzero(size)
                least = np.zeros((part.num_rows, SIGNATURE), np.uint64)
                key = np.zeros((2, part.num_rows), np.uint64)
                if len(full):
                    for i, factor in enumerate(_FACTORS):
                        least[full, i] = np.minimum.reduceat(values * factor, first[full])
                    key[0, full] = np.add.reduceat(mix(values), first[full])
                    key[1, full] = np.add.reduceat(mix(values * _FACTORS[0]), first[full])
                least = mix(least)
                bytes_ = pa.Array.from_buffers(pa.binary(SIGNATURE), part.num_rows,
                                               [None, pa.py_buffer(least.astype(np.uint8).tobytes())])
                tokens = pa.FixedSizeListArray.from_arrays(pa.array(least[:, :TREES].astype(np.int64).ravel()), TREES)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(size), pa.array(key[0].astype(np.int64)), pa.array(key[1].astype(np.int64)),
                     bytes_.cast(pa.binary()), tokens.cast(pa.list_(pa.int64()))],
                    names=["id", "n_shingles", "key1", "key2", "signature", "tokens"])

    return arrow_map(docs, sign, f"id {id_type}, n_shingles long, key1 long, key2 long, signature binary, tokens array<long>")


def _block(node: Column, row: Column, count: Column) -> Column:
    """A random part of ``node``, of about ``NODE_ROWS`` rows."""
    return F.xxhash64(node, F.pmod(F.xxhash64(row, node), F.ceil(count / NODE_ROWS)))


def _leaves(sets: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``node, id, signature`` of the nodes to compare, of ``NODE_ROWS`` at most, and ``a, b`` links of the rest.

    Nodes still larger after the last level are not compared: each is plausible as a whole.
    """
    rows = sets.select("id", "signature", F.posexplode("tokens").alias("tree", "token")).select(
        "id", "signature", F.xxhash64("tree", "token").alias("node"))
    done, crowded = [], None
    for level in range(len(BRANCHINGS) + 1):
        large = saved(rows.groupBy("node").count().filter(F.col("count") > NODE_ROWS), "large-nodes", narrow=True)
        done.append(rows.join(large, "node", "left_anti").select("node", "id", "signature"))
        rest = rows.join(large, "node")
        if large.isEmpty():
            break
        if level == len(BRANCHINGS):
            crowded = rest.select("node", "id")
            hubs = crowded.groupBy("node").agg(F.min("id").alias("a"))
            crowded = crowded.join(hubs, "node").filter("id <> a").select("a", F.col("id").alias("b")).distinct()
            break
        chosen = F.explode(F.array(*(F.pmod(F.xxhash64("node", F.lit(k)), F.lit(SIGNATURE)).cast("int")
                                   for k in range(BRANCHINGS[level]))))
        rows = saved(rest.withColumn("at", chosen)
                     .select("id", "signature", F.xxhash64("node", "at", F.expr("substring(signature, at + 1, 1)")).alias("node")),
                     "branches", narrow=True)
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out, crowded


def _plausible_links(leaves: DataFrame, least: float) -> DataFrame:
    id_type = leaves.schema["id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "node"):
            node, n = table.column("node").to_numpy(), table.num_rows
            signs = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(n, SIGNATURE)
            left, right = [], []
            at = np.arange(n)
            for step in range(1, n):
                at = at[at + step < n]
                at = at[node[at] == node[at + step]]
                if not len(at):
                    break
                alike = at[(signs[at] == signs[at + step]).mean(axis=1) >= least]
                left.append(alike), right.append(alike + step)
            if left:
                root = roots(n, np.concatenate(left), np.concatenate(right))
                linked = np.flatnonzero(root != np.arange(n))
                ids = table.column("id").combine_chunks()
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(root[linked])), ids.take(pa.array(linked))], names=["a", "b"])

    grouped = leaves.repartition("node").sortWithinPartitions("node", "id")
    return arrow_map(grouped, compare, f"a {id_type}, b {id_type}")


def _shared_sizes(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Intersection sizes of all sets of a block, as products of membership matrices."""
    n = len(first) - 1
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    place = np.cumsum(count > 1) - 1
    row = np.repeat(np.arange(n), np.diff(first))
    keep = count[column] > 1
    row, column = row[keep], place[column[keep]]
    shared = np.zeros((n, n))
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for low in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
        a, b = np.searchsorted(column, (low, low + 4096))
        member = np.zeros((n, 4096), np.float32)
        member[row[a:b], column[a:b] - low] = 1
        shared += member @ member.T
    return shared


def _confirmed_links(texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between texts of a ``block`` whose full shingle sets are similar; a spanning forest of them."""
    id_type = texts.schema["id"].dataType.simpleString()

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block", least_rows=1000):
            block, ids = table.column("block").to_numpy(), table.column("id").combine_chunks()
            bounds = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1], [True])))
            a, b = [], []
            for low, high in zip(bounds[:-1], bounds[1:]):
                if high - low < 2:
                    continue
                values, first = _sets_of(table.column("text")[low:high].combine_chunks(), shingle)
                shared, size = _shared_sizes(values, first), np.diff(first)
                left, right = np.nonzero(np.triu(100 * shared >= percent * (size[:, None] + size - shared), 1))
                root = roots(high - low, left, right)
                linked = np.flatnonzero(root != np.arange(high - low))
                a.append(low + root[linked]), b.append(low + linked)
            if a:
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(np.concatenate(x))) for x in (a, b)], names=["a", "b"])

    grouped = texts.select("block", "id", "text").repartition("block").sortWithinPartitions("block", "id")
    return arrow_map(grouped, confirm, f"a {id_type}, b {id_type}")


def _rare_shingles(large: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``shingle, id, short`` for the rarest shingles of each member of a large family.

    In any one order of shingles, two similar sets share one among the first few of each:
    the first ninth of the smaller set (``short``) and the first fifth of the larger, at 80
    percent. The order puts shingles first that a sample of the family lacks, so that what
    all members have in common brings few of them together. The sample decides the order
    only, so no link depends on it.

    Members that share such shingles within a task's block get one made-up shingle in common,
    and one of them stands for all with each real one. So near copies cost a few rows each.
    """
    id_type = large.schema["id"].dataType.simpleString()
    slots = F.ceil(F.col("members") / (2 * NODE_ROWS))
    sampled = F.pmod(F.xxhash64(F.lit(5), "id"), F.ceil(F.col("members") / SAMPLE)) == 0
    members = large.withColumn("slot", F.pmod(F.xxhash64("id"), slots)).withColumn("sampled", F.lit(False))
    sample = (large.filter(sampled).withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), slots - 1)))
              .withColumn("sampled", F.lit(True)))
    rows = members.union(sample).select(F.xxhash64("family", "slot").alias("block"), F.xxhash64("family").alias("family"),
                                        "sampled", "id", "text")

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block", least_rows=1000):
            block = table.column("block").to_numpy()
            bounds = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1], [True])))
            for low, high in zip(bounds[:-1], bounds[1:]):
                part = table.slice(low, high - low).combine_chunks()
                values, first = _sets_of(part.column("text").combine_chunks(), shingle)
                size = np.diff(first)
                in_sample = part.column("sampled").to_numpy()
                row = np.repeat(np.arange(high - low), size)
                distinct, place = np.unique(values, return_inverse=True)
                common = np.bincount(place[in_sample[row]], minlength=len(distinct))
                order = np.lexsort((values, common[place], row))
                at = np.arange(len(values)) - first[row]
                short = at <= (size - -(-2 * percent * size // (100 + percent)))[row]
                keep = ~in_sample[row] & (at <= (size - -(-percent * size // 100))[row])
                shared, holder, short = values[order][keep], row[keep], short[keep]
                _, which = np.unique(shared, return_inverse=True)
                hub = np.full(len(shared) + 1, high - low)
                np.minimum.at(hub, which[short], holder[short])
                linked = hub[which] < high - low
                root = roots(high - low, hub[which][linked], holder[linked])
                ranked = np.lexsort((~short, root[holder], which))
                group = which[ranked] * (high - low) + root[holder[ranked]]
                one = ranked[np.flatnonzero(np.diff(group, prepend=-1))]
                joined = np.flatnonzero(np.bincount(root)[root] > 1)
                of_family = mix(part.column("family").to_numpy()[:1].astype(np.uint64))
                of_block = mix(mix(block[low:low + 1].astype(np.uint64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate((mix(shared[one] + of_family), mix(of_block + root[joined].astype(np.uint64)))).astype(np.int64)),
                     part.column("id").combine_chunks().take(pa.array(np.concatenate((holder[one], joined)))),
                     pa.array(np.concatenate((short[one], np.ones(len(joined), bool))))],
                    names=["shingle", "id", "short"])

    grouped = rows.repartition("block").sortWithinPartitions("block", "id")
    return arrow_map(grouped, rarest, f"shingle long, id {id_type}, short boolean")


def _divided_families(texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``texts`` with large families divided into those that rare shingles connect; texts left alone go."""
    large = F.col("members") > NODE_ROWS
    rare = saved(_rare_shingles(texts.filter(large), shingle, percent), "rare-shingles")
    hubs = (rare.groupBy("shingle").agg(F.min(F.when(F.col("short"), F.col("id"))).alias("a"),
                                        F.min("id").alias("least"), F.max("id").alias("most"))
            .filter("a is not null and least <> most").select("shingle", "a"))
    links = rare.join(hubs, "shingle").filter("id <> a").select("a", F.col("id").alias("b")).distinct()
    parts = connected_components(links)
    sizes = parts.groupBy("component").agg(F.count("*").alias("members"))
    parts = parts.join(sizes, "component").select("id", F.col("component").alias("family"), "members")
    divided = texts.filter(large).drop("family", "members").join(parts, "id")
    return saved(texts.filter(~large).unionByName(divided), "family-texts")


def _links_of_strays(texts: DataFrame, components: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links between large families and those of their members outside the largest component."""
    large = texts.filter(F.col("members") > NODE_ROWS)
    placed = large.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    main = (placed.groupBy("family", "component").count()
            .groupBy("family").agg(F.max_by("component", F.struct("count", "component")).alias("main")))
    placed = placed.join(main, "family")
    strays = saved(placed.filter("component <> main").select("family", "id", "text", "members"), "strays")
    parts = strays.groupBy("family").agg(F.ceil(F.count("*") / NODE_ROWS).alias("parts"))

    def spread(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(of) - 1))

    slots = F.ceil(F.col("members") / NODE_ROWS)
    queries = (strays.join(parts, "family").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
               .withColumn("slots", slots).withColumn("slot", spread("slots")))
    everyone = (large.join(parts, "family").withColumn("slot", F.pmod(F.xxhash64(F.lit(9), "id"), slots))
                .withColumn("part", spread("parts")))
    both = [x.select(F.xxhash64("family", "slot", "part").alias("block"), "id", "text") for x in (queries, everyone)]
    return _confirmed_links(both[0].union(both[1]), shingle, percent)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                          percent: int = 80) -> DataFrame:
    """``id, n_shingles, component`` per row: groups linked by Jaccard similarity of ``percent`` or more.

    Words are compared with A-Z in lower case. A text of fewer than ``shingle`` words
    is one shingle. A group is named by its smallest id.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = saved(_signatures(named, shingle), "signatures")
    sets = saved(signed.filter("n_shingles > 0").groupBy("key1", "key2", "n_shingles")
                 .agg(F.min("id").alias("id"), F.first("signature").alias("signature"), F.first("tokens").alias("tokens")),
                 "shingle-sets")
    leaves, crowded = _leaves(sets)
    plausible = _plausible_links(leaves, percent / 100 - MARGIN)
    families = connected_components(plausible if crowded is None else plausible.union(crowded))
    sizes = families.groupBy("component").agg(F.count("*").alias("members"))
    members = families.join(sizes, "component").select("id", F.col("component").alias("family"), "members")
    members = saved(members, "family-members", narrow=True)
    texts = saved(rows_that_may_match(named, "id", members).join(members, "id").dropDuplicates(["id"]), "family-texts")
    if not texts.filter(F.col("members") > NODE_ROWS).isEmpty():
        texts = _divided_families(texts, shingle, percent)
    division = F.explode(F.when(F.col("members") > NODE_ROWS, F.array(*map(F.lit, range(DIVISIONS)))).otherwise(F.array(F.lit(0))))
    blocks = texts.withColumn("division", division).withColumn(
        "block", _block(F.xxhash64("family", "division"), F.col("id"), F.col("members")))
    links = saved(_confirmed_links(blocks, shingle, percent), "near-links")
    components = connected_components(links)
    if not texts.filter(F.col("members") > NODE_ROWS).isEmpty():
        more = saved(_links_of_strays(texts, components, shingle, percent), "near-links")
        if not more.isEmpty():
            components = connected_components(links.union(more))
    named_sets = (sets.join(components, "id", "left")
                  .select("key1", "key2", "n_shingles", F.coalesce("component", "id").alias("component")))
    return (signed.select("id", "n_shingles", "key1", "key2").join(named_sets, ["key1", "key2", "n_shingles"], "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component")))
