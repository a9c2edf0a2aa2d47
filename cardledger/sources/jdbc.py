"""Operational tables and report sinks over JDBC.

Reads are split into parallel slices: by a numeric or date column with bounds, or
by explicit predicates (one slice each) for string keys such as card numbers.
Writes append in batches. Connection settings always come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               partition_column: str | None = None, lower: int | str | None = None,
               upper: int | str | None = None, num_partitions: int | None = None,
               predicates: list[str] | None = None, fetch_size: int = 10000) -> DataFrame:
    props = {"fetchsize": str(fetch_size), **properties}
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def key_slices(column: str, slices: int, key_length: int = 20) -> list[str]:
    """Predicates splitting a text key into ``slices`` disjoint, covering slices.

    The slice comes from a weighted sum of the trimmed key's first ``key_length``
    characters, so keys of equal length and ending spread evenly. Each row falls in
    exactly one slice (NULL keys in the last), so a parallel read returns every row once.
    """
    terms = " + ".join(f"COALESCE(ASCII(SUBSTR(TRIM({column}), {i}, 1)), 0) * {31 ** (i % 4) + i}"
                       for i in range(1, key_length + 1))
    preds = [f"MOD({terms}, {slices}) = {i}" for i in range(slices)]
    preds[-1] = f"({preds[-1]}) OR {column} IS NULL"
    return preds


def append_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                 batch_size: int = 10000) -> None:
    df.write.mode("append").option("batchsize", str(batch_size)).jdbc(url, table,
                                                                       properties=properties)
