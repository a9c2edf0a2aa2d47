"""Drive the nightly job from files arriving in a drop folder.

A ``binaryFile`` file stream (content not read) tracks which drop files are new;
its checkpoint makes every file count once across stops and restarts, and
``cleanSource=archive`` moves consumed files to the archive folder. Spark archives a
batch's files once the next batch is planned, so every batch with files is followed by
an empty one. Each micro-batch is handed to
``NightlyFromDrops``, which groups the new files by business day and runs the
nightly job for each day in order, catching up days that brought no file. Every
nightly step is rerunnable, so a replayed micro-batch changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardledger.functions import business_date_of_file
from cardledger.operators.history import bootstrap_label
from cardledger.plans.warehouse import NightInputs, Warehouse
from cardledger.sources.drops import PATTERNS, read_kind
from cardledger import schemas

BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"
DROP_GLOB = "{" + ",".join(PATTERNS.values()) + "}"
CONSUMED = schemas.struct(("file_name", schemas.S), ("kind", schemas.S),
                          ("business_date", schemas.D), ("rows_read", schemas.T.LongType()),
                          ("path", schemas.S))


def _kind(name: str) -> str | None:
    import fnmatch

    for kind, glob in PATTERNS.items():
        if fnmatch.fnmatch(name, glob):
            return kind
    return None


def night_inputs_from_files(spark: SparkSession, files: dict[str, list[str]],
                            sources: dict[str, DataFrame]) -> NightInputs:
    """A night's inputs from its drop files (paths by kind; a kind may be missing)."""
    read = {kind: read_kind(spark, kind, paths) for kind, paths in files.items()}
    no_lines = schemas.struct(*[(c, schemas.TS if c == "trans_date" else schemas.S) for c in (
        "trans_id", "trans_date", "amt", "card_num", "oper_type", "oper_result", "terminal", "file_name")])
    lines = read["transactions"] if "transactions" in read else spark.createDataFrame([], no_lines)
    return NightInputs(lines, read.get("terminals"), read.get("blacklist"), sources)


class NightlyFromDrops:
    """``foreachBatch`` handler: run the nightly job for the days a batch brings.

    ``sources_at(day)`` returns the operational tables as read that night
    (cards/accounts/clients, as in ``NightInputs.sources``).
    """

    def __init__(self, warehouse: Warehouse, sources_at: Callable[[dt.date], dict[str, DataFrame]],
                 report_dt: dt.date, first_day: dt.date, run_report: bool = True,
                 archive: str | None = None):
        self.wh = warehouse
        self.sources_at = sources_at
        self.report_dt = report_dt
        self.first_day = first_day
        self.run_report = run_report
        self.archive = archive

    def _night(self, day: dt.date, files: dict[str, list[str]]) -> None:
        inputs = night_inputs_from_files(self.wh.spark, files, self.sources_at(day))
        if self.run_report:
            self.wh.daily_run(inputs, day, self.report_dt)
        else:
            self.wh.daily_load(inputs, day)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        paths = sorted(r["path"] for r in batch.select("path").collect())
        by_day: dict[dt.date, dict[str, list[str]]] = {}
        rejected: list[str] = []
        for p in paths:
            name = p.rsplit("/", 1)[-1]
            kind = _kind(name)
            day = _file_day(name)
            if kind is None or day is None:
                rejected.append(p)
                continue
            by_day.setdefault(day, {}).setdefault(kind, []).append(p)
        if by_day or rejected:
            self._record(spark, by_day, rejected, batch_id)
        if not by_day:
            return
        if self.wh.last_committed() is None:
            label = bootstrap_label(self.first_day)
            self.wh.bootstrap_states(self.sources_at(label), self.first_day)
        last = self.wh.last_committed()
        start = min(min(by_day), last + dt.timedelta(days=1))
        end = max(max(by_day), last)
        day = max(start, self.first_day)
        while day <= end:
            self._night(day, self._files_of(day))
            day += dt.timedelta(days=1)

    def _files_of(self, day: dt.date) -> dict[str, list[str]]:
        """All files of ``day`` that this and earlier batches brought, where they are now."""
        return {kind: sorted({self._current(p) for p in paths})
                for kind, paths in self.wh.consumed_paths(day).items()}

    def _current(self, path: str) -> str:
        """The file's place in the drop folder, or in the archive once it was moved there."""
        from urllib.parse import urlparse

        fs, p = self.wh._fs(path)
        if self.archive is None or fs.exists(p):
            return path
        return self.archive.rstrip("/") + urlparse(path).path

    def _record(self, spark: SparkSession, by_day: dict, rejected: list[str], batch_id: int) -> None:
        """List the batch's files; those whose name carries no day are of kind ``rejected``."""
        rows = None
        if rejected:
            rows = spark.createDataFrame([(p.rsplit("/", 1)[-1], "rejected", None, 0, p) for p in rejected], CONSUMED)
        for day, kinds in by_day.items():
            for kind, ps in kinds.items():
                counts = read_kind(spark, kind, ps).groupBy("file_name").agg(
                    F.count(F.lit(1)).alias("rows_read"))
                listed = spark.createDataFrame([(p.rsplit("/", 1)[-1], p) for p in ps],
                                               "file_name string, path string")
                part = listed.join(counts, "file_name", "left").select(
                    "file_name", F.lit(kind).alias("kind"),
                    business_date_of_file("file_name").alias("business_date"),
                    F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"), "path")
                rows = part if rows is None else rows.unionByName(part)
        self.wh.record_consumed(rows, batch_id)


def _file_day(name: str) -> dt.date | None:
    import re

    m = re.search(r"([0-9]{8})", name)
    try:
        return dt.datetime.strptime(m.group(1), "%Y%m%d").date() if m else None
    except ValueError:  # eight digits that are no date
        return None


def start_drop_stream(spark: SparkSession, drop_folder: str, checkpoint: str, archive: str,
                      handler: NightlyFromDrops, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once the folder is consumed."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE)
              .option("pathGlobFilter", DROP_GLOB)
              .option("cleanSource", "archive").option("sourceArchiveDir", archive))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    handler.archive = archive
    # The watermark on the time of arrival moves with every batch that brings files, and a
    # moved watermark makes Spark run another batch: that one archives the files.
    arrived = reader.load(drop_folder).select("path", F.current_timestamp().alias("arrived"))
    files = arrived.withWatermark("arrived", "0 seconds").dropDuplicatesWithinWatermark(["path"]).select("path")
    writer = files.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    # A stream takes over the session's settings when it starts. Its state is a few paths a
    # day: one partition, where every further one costs a commit per batch.
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)

