"""Allow or block URLs by a short rule list, and by logistic regression where no rule fits.

The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z
lower-cased; the path follows up to ``?``, ``#`` or the end. A null URL or one without
``://`` has an empty host and path; rules never fit it, the model judges it by its bias.

A rule names a host and the start of a path. It fits that host and all hosts below it;
the longest fitting rule wins. Other URLs get the verdict of a logistic regression on the
hashed character n-grams of host and path. It learns from a small table of labelled URLs,
such as those that a rule decides.

All work on URLs is done by SQL functions. The model is one list of weights of fixed
length; a training step is one aggregation over the labelled URLs. Rows are judged one by
one, so repeated URLs get equal verdicts, and an empty table gives an empty result. Without
any label, every URL that no rule decides is allowed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.tables import saved

ALLOW, BLOCK = "allow", "block"
#: Weights of the model; n-grams are hashed onto them. The last one is the bias.
WEIGHTS = 4096
GRAM = 4
STEPS, RATE, DECAY = 30, 0.5, 1e-4
#: Distinct labelled URLs that the model learns from at most, chosen by hash.
MOST_LABELLED = 20_000


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str  # starts with "/"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty for a null or one without ``://``."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def deciding_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(host: Column, path: Column) -> Column:
    """Numbers of the weights that belong to a URL: its distinct n-grams and the bias."""
    def of(kind: str, text: Column) -> Column:
        marked = F.concat(F.lit("^"), text, F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(marked) - GRAM + 1))
        return F.transform(starts, lambda i: F.pmod(F.xxhash64(F.lit(kind), F.substring(marked, i, F.lit(GRAM))), F.lit(WEIGHTS - 1)).cast("int"))

    return F.array_append(F.array_distinct(F.concat(of("host", host), of("path", path))), F.lit(WEIGHTS - 1))


def _probability(grams: Column, weights: list[float]) -> Column:
    """Probability that a URL is to be blocked."""
    table = F.split(F.lit(" ".join(map(repr, weights))), " ").cast("array<double>")  # folded to one literal
    total = F.aggregate(grams, F.lit(0.0), lambda s, g: s + F.get(table, g))
    return 1 / (1 + F.exp(-total / F.sqrt(F.size(grams))))


def fit_url_model(labelled: DataFrame) -> list[float]:
    """Weights learned from ``host, path, verdict``; rows without a verdict are left out.

    Both verdicts weigh the same in all, however many URLs have them. Each step moves
    every weight by its gradient, scaled by the gradients it has seen so far.
    """
    rows = labelled.filter(F.col("verdict").isNotNull()).select("host", "path", "verdict").distinct()
    rows = saved(rows.orderBy(F.xxhash64("host", "path"), "host", "path", "verdict").limit(MOST_LABELLED)
                 .select(_grams(F.col("host"), F.col("path")).alias("grams"), (F.col("verdict") == BLOCK).cast("double").alias("label")),
                 "labelled-urls", narrow=True)
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    weights, seen = [0.0] * WEIGHTS, [0.0] * WEIGHTS
    if len(counts) < 2:
        bias = 0.0 if not counts else 1.0 if 1.0 in counts else -1.0
        return [*weights[:-1], bias]
    share = F.when(F.col("label") == 1, 0.5 / counts[1.0]).otherwise(0.5 / counts[0.0])
    for _ in range(STEPS):
        error = (_probability(F.col("grams"), weights) - F.col("label")) * share / F.sqrt(F.size("grams"))
        steps = (rows.select(error.alias("error"), F.explode("grams").alias("gram"))
                 .groupBy("gram").agg(F.sum("error").alias("slope")).collect())  # one row per weight
        for gram, slope in steps:
            slope += DECAY * weights[gram]
            seen[gram] += slope * slope
            weights[gram] -= RATE * slope / (math.sqrt(seen[gram]) + 1e-9)
    return weights


def judged_urls(pages: DataFrame, rules: Sequence[Rule], weights: list[float], url_col: str = "url") -> DataFrame:
    """``row, host, path, rule, verdict, probability`` of every row; ``row`` holds the given columns."""
    host, path = host_and_path(F.col(f"row.`{url_col}`"))
    parts = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row")).select("row", host.alias("host"), path.alias("path"))
    judged = parts.select("*", deciding_rule(F.col("host"), F.col("path"), rules).alias("decided"),
                          _probability(_grams(F.col("host"), F.col("path")), weights).alias("probability"))
    learned = F.when(F.col("probability") > 0.5, BLOCK).otherwise(ALLOW)
    return judged.select("row", "host", "path", "decided.rule", F.coalesce("decided.verdict", learned).alias("verdict"), "probability")


def labelled_by_rules(urls: DataFrame, rules: Sequence[Rule], url_col: str = "url") -> DataFrame:
    """``host, path, verdict`` of the URLs that a rule decides."""
    host, path = host_and_path(F.col(url_col))
    parts = urls.select(host.alias("host"), path.alias("path"))
    return (parts.withColumn("verdict", deciding_rule(F.col("host"), F.col("path"), rules)["verdict"])
            .filter(F.col("verdict").isNotNull()))
