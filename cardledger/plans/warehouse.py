"""The warehouse on shared storage and its nightly jobs.

Layout under ``root`` (Parquet everywhere; every run writes only its own paths):

* ``fact_transactions/business_date=D``       transactions first delivered on day D
* ``fact_passport_blacklist/business_date=D`` blacklist listings loaded on day D
* ``quarantine/business_date=D``              lines of day D that fail validation
* ``staging/<source>/as_of=D``                the night's frozen inputs
* ``staging/new_<source>/as_of=D``            versions and tombstones night D added
* ``dim_<name>/as_of=D``                      a whole history as it stood after night D
* ``dim_<name>_changes/as_of=D``              histories of the keys that night D touched
* ``rep_fraud/as_of=D/event_date=E``          report rows of date E written by night D
* ``rep_fraud_dates/as_of=D``                 the event dates night D (re)wrote
* ``erased_holders/as_of=D.N``                holders whose personal data was erased after night D
* ``watermarks/as_of=D``                      marks after night D, written last

A whole history is written by the bootstrap and then every ``NIGHTS_PER_COPY`` nights;
readers put the changes since then in place. A correction made after night D has the
tag ``as_of=D.0001`` (then ``D.0002`` ...): it follows night D and precedes the next one.

A night is committed when its marks exist; the next night reads only committed
state (the previous night's ``as_of`` paths), so a night that stopped part-way is
simply run again: it overwrites its own paths and never a path it reads.
The current report of a date is the one written by the latest night that listed it.
"""

from __future__ import annotations

import datetime as dt
import re
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions import FILE_MARK_START, business_date_of_file, date_literal, ts_literal
from cardledger.operators import fraud
from cardledger.operators.erased import with_erased_holders, without_personal_data
from cardledger.operators.history import (
    RUN_DATE, TERMINAL_ATTRS, TERMINAL_KEY, bootstrap_label, dimension_changes,
    midnight, snapshot_changes, touched_histories, with_later_histories,
)
from cardledger.operators.source_state import DIMENSIONS, end_of_day, source_state
from cardledger.operators.transactions import (
    FACT_COLUMNS, first_deliveries, parse_transaction_lines, validate_transactions,
)
from cardledger.plans.inputs import DropTables, days_between, files_by_day
from cardledger.plans.rebuild import HISTORY_KEYS
from cardledger import schemas

REPORT_DATES = schemas.struct(("event_date", schemas.D), ("as_of", schemas.S))
STORED_REPORT = schemas.with_fields(schemas.REP_FRAUD, ("trans_id", schemas.S), ("card_num", schemas.S))
STORED_DATED = schemas.with_fields(STORED_REPORT, ("event_date", schemas.D))
REPORT_ROWS = schemas.with_fields(STORED_REPORT, ("as_of", schemas.S), ("event_date", schemas.D))
HISTORY_TABLES = {"cards": "dim_cards", "accounts": "dim_accounts", "clients": "dim_clients",
                  "terminals": "dim_terminals"}
NIGHTS_PER_COPY = 7
REPORTS_AT_ONCE = 3  # nights whose reports a backfill recomputes beside the loads
MARK_SOURCES = ("cards", "accounts", "clients", "blacklist", "transactions")
REPORT_TABLES = ("fact_transactions", "fact_passport_blacklist", "dim_cards", "dim_accounts",
                 "dim_clients", "dim_terminals", "watermarks", "rep_fraud")


@dataclass
class NightInputs:
    """What one night reads: the day's drops and the operational tables' state.

    ``terminals`` / ``blacklist`` are ``None``, or empty, when the day has no such file.
    ``sources`` maps cards/accounts/clients to the table as read that night
    (key, attributes, create_dt, update_dt).
    """

    lines: DataFrame
    terminals: DataFrame | None
    blacklist: DataFrame | None
    sources: dict[str, DataFrame]


def night_inputs_from_tables(tables: DropTables, day: dt.date,
                             files: dict[dt.date, list[str]] | None = None) -> NightInputs:
    """The inputs of night ``day`` from table-form drops and change logs.

    With ``files`` (``files_by_day``) the day's lines are selected by exact file name,
    which Parquet statistics can use; without it, by the day in each line's file name.
    """
    is_day = (business_date_of_file("file_name") == date_literal(day) if files is None
              else F.col("file_name").isin(files.get(day, [])))
    logs = {"cards": tables.cards, "accounts": tables.accounts, "clients": tables.clients}
    return NightInputs(
        lines=tables.transactions.where(is_day),
        terminals=tables.terminals.where(is_day),
        blacklist=tables.blacklist.where(is_day),
        sources={d.source: source_state(logs[d.source], d, end_of_day(day)) for d in DIMENSIONS},
    )


def _hist_schema(name: str):
    base = {"dim_cards": schemas.DIM_CARDS, "dim_accounts": schemas.DIM_ACCOUNTS,
            "dim_clients": schemas.DIM_CLIENTS, "dim_terminals": schemas.DIM_TERMINALS}[name]
    return schemas.with_fields(base, (RUN_DATE, schemas.D))


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------ storage helpers
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _committed(self, path: str) -> bool:
        fs, p = self._fs(path + "/_SUCCESS")
        return bool(fs.exists(p))

    def _tags(self, table: str, prefix: str) -> list[str]:
        """Values of the committed ``prefix=value`` folders of a table, ascending as text."""
        folder = re.sub(r"([\\*?\[\]{}^])", r"\\\1", self.path(table))
        fs, p = self._fs(f"{folder}/{prefix}=*/_SUCCESS")
        return sorted(st.getPath().getParent().getName().split("=", 1)[1] for st in fs.globStatus(p))

    def _days(self, table: str, prefix: str) -> list[dt.date]:
        """Days of the committed ``prefix=YYYY-MM-DD`` folders of a table, ascending."""
        return [dt.date.fromisoformat(t) for t in self._tags(table, prefix)]

    def _mark_partitions(self, table: str, prefix: str, first: dt.date, last: dt.date) -> None:
        """Mark every day folder of a partitioned write as committed.

        A night writes its own day folder with its own commit marker; a partitioned
        write marks only the table root. A day without rows gets a folder that holds
        the marker alone.
        """
        for day in days_between(first, last):
            fs, marker = self._fs(self.path(table, f"{prefix}={day.isoformat()}", "_SUCCESS"))
            if not fs.exists(marker):
                fs.create(marker).close()

    def _write_days(self, df: DataFrame, table: str, column: str, first: dt.date, last: dt.date) -> None:
        """Write one committed folder per day, replacing only the days written."""
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            column).parquet(self.path(table))
        self._mark_partitions(table, column, first, last)

    def _write(self, df: DataFrame, *parts: str, partition_by: str | None = None) -> None:
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.parquet(self.path(*parts))

    def _read(self, *parts: str, schema=None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(*parts))

    def _write_read(self, df: DataFrame, *parts: str) -> DataFrame:
        """Write a table and read it back with the known schema (no inference job)."""
        self._write(df, *parts)
        return self._read(*parts, schema=df.schema)

    def _read_days(self, table: str, days: list[dt.date], schema) -> DataFrame:
        """Union of ``business_date=D`` folders, with the partition column."""
        if not days:
            return self.spark.createDataFrame([], schema)
        paths = [self.path(table, f"business_date={d.isoformat()}") for d in days]
        return self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(*paths)

    # --------------------------------------------------------------- committed state
    def committed_days(self) -> list[dt.date]:
        """Nights whose marks were written, the bootstrap label included."""
        return self._days("watermarks", "as_of")

    def last_committed(self) -> dt.date | None:
        days = self.committed_days()
        return days[-1] if days else None

    def report_written(self, day: dt.date) -> bool:
        tag = f"as_of={day.isoformat()}"
        return all(self._committed(self.path(t, tag)) for t in ("rep_fraud", "rep_fraud_dates"))

    def marks(self, as_of: dt.date) -> dict[str, dt.datetime | None]:
        rows = self.marks_table(as_of).collect()
        return {r["source"]: r["last_update_dt"] for r in rows}

    def marks_table(self, as_of: dt.date) -> DataFrame:
        return self._read("watermarks", f"as_of={as_of.isoformat()}", schema=schemas.WATERMARKS)

    def history(self, source: str, as_of: dt.date, before: str | None = None) -> DataFrame:
        """A history as it stands after night ``as_of``: the last whole copy with the changes since.

        With ``before``, a correction's tag, neither that correction nor later ones count.
        """
        table = HISTORY_TABLES[source]
        copies = [d.isoformat() for d in self._days(table, "as_of") if d <= as_of]
        if not copies:
            raise RuntimeError(f"no history of {source} was written up to {as_of}")
        whole = self._read(table, f"as_of={copies[-1]}", schema=_hist_schema(table))
        later = [t for t in self._tags(f"{table}_changes", "as_of")
                 if copies[-1] < t < (before or _next_tag(as_of))]
        return with_later_histories(whole, self._history_changes(source, later), HISTORY_KEYS[source],
                                    "as_of") if later else whole

    def _history_changes(self, source: str, tags: list[str]) -> DataFrame:
        """Histories of the keys touched by the writes ``tags``, with the write in ``as_of``."""
        table = HISTORY_TABLES[source]
        stored = schemas.with_fields(_hist_schema(table), ("as_of", schemas.S))
        return self.spark.read.schema(stored).option("basePath", self.path(f"{table}_changes")).parquet(
            *[self.path(f"{table}_changes", f"as_of={t}") for t in tags])

    def write_history_changes(self, source: str, histories: DataFrame, tag: str) -> None:
        """Write whole histories of some keys, which replace those stored before ``tag``."""
        self._write(histories, f"{HISTORY_TABLES[source]}_changes", f"as_of={tag}")

    def next_correction(self, night: dt.date) -> str:
        """Tag of the first correction after ``night`` whose report is not yet written."""
        done = [int(t.split(".")[1]) for t in self._tags("rep_fraud_dates", "as_of")
                if t.startswith(f"{night}.")]
        return f"{night}.{max(done, default=0) + 1:04d}"

    def staged(self, name: str, nights: list[dt.date], schema) -> DataFrame:
        """Drop lines that the nights staged, with the night in ``as_of``."""
        held = set(self._days(f"staging/{name}", "as_of")) & set(nights)
        stored = schemas.with_fields(schema, ("as_of", schemas.D))
        if not held:
            return self.spark.createDataFrame([], stored)
        return self.spark.read.schema(stored).option("basePath", self.path("staging", name)).parquet(
            *[self.path("staging", name, f"as_of={d}") for d in sorted(held)])

    def fact_days(self, table: str = "fact_transactions") -> list[dt.date]:
        return self._days(table, "business_date")

    def facts(self, through: dt.date | None = None, before: dt.date | None = None) -> DataFrame:
        days = [d for d in self.fact_days() if (through is None or d <= through)
                and (before is None or d < before)]
        return self._read_days("fact_transactions", days, schemas.FACT_TRANSACTIONS)

    def blacklist_facts(self, through: dt.date | None = None) -> DataFrame:
        days = [d for d in self.fact_days("fact_passport_blacklist")
                if through is None or d <= through]
        return self._read_days("fact_passport_blacklist", days, schemas.FACT_BLACKLIST_LOADED)

    def erased_holders(self, before: str | None = None) -> DataFrame:
        """Versions of holders whose personal data was erased (before ``before``)."""
        tags = [t for t in self._tags("erased_holders", "as_of") if before is None or t < before]
        if not tags:
            return self.spark.createDataFrame([], schemas.ERASED_HOLDERS)
        return self.spark.read.schema(schemas.ERASED_HOLDERS).parquet(
            *[self.path("erased_holders", f"as_of={t}") for t in tags])

    def without_erased_data(self, states: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Operational tables as read, with NULL personal data for erased holders."""
        if "clients" not in states or not self._tags("erased_holders", "as_of"):
            return states
        return states | {"clients": without_personal_data(states["clients"], self.erased_holders())}

    def write_marks(self, day: dt.date, marks: dict[str, dt.datetime | None]) -> None:
        rows = [F.struct(F.lit(s).alias("source"), _ts_or_null(marks.get(s)).alias("last_update_dt"))
                for s in MARK_SOURCES]
        self._write(self._literal_rows(rows), "watermarks", f"as_of={day.isoformat()}")

    def _literal_rows(self, rows: list[Column]) -> DataFrame:
        """A table of a few literal structs, in one partition."""
        return self.spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows)))

    # -------------------------------------------------------------------- bootstrap
    def bootstrap(self, tables: DropTables, first_day: dt.date) -> DataFrame:
        """Initial load at ``first_day`` 00:00: one open version per live source row.

        Writes the card, account and holder histories and the marks (terminals start
        empty and first arrive with a terminal file). Returns the marks.
        """
        logs = {"cards": tables.cards, "accounts": tables.accounts, "clients": tables.clients}
        states = {d.source: source_state(logs[d.source], d, midnight(first_day)) for d in DIMENSIONS}
        return self.bootstrap_states(states, first_day)

    def bootstrap_states(self, states: dict[str, DataFrame], first_day: dt.date) -> DataFrame:
        """Bootstrap from the operational tables as read at ``first_day`` 00:00."""
        label = bootstrap_label(first_day)
        marks: dict[str, dt.datetime | None] = {}
        for d in DIMENSIONS:
            empty = self.spark.createDataFrame([], _hist_schema(HISTORY_TABLES[d.source]))
            added = dimension_changes(empty, states[d.source], d, label, None)
            self._write(touched_histories(empty, added, d.out_key, d.out_attrs), HISTORY_TABLES[d.source],
                        f"as_of={label.isoformat()}")
            marks[d.source] = self.history(d.source, label).agg(F.max("effective_from")).first()[0]
        empty_t = self.spark.createDataFrame([], _hist_schema("dim_terminals"))
        self._write(empty_t, "dim_terminals", f"as_of={label.isoformat()}")
        marks["blacklist"] = FILE_MARK_START
        marks["transactions"] = FILE_MARK_START
        self.write_marks(label, marks)
        return self.marks_table(label)

    def restore(self, rebuild, through: dt.date, report_dt: dt.date) -> None:
        """Write the state after night ``through`` from a ``SpanRebuild`` of the inputs.

        Used to start the nightly job mid-span, or to recover a lost warehouse,
        without replaying every earlier night.
        """
        self.restore_transaction_facts(rebuild, through)
        self.restore_blacklist_facts(rebuild, through)
        in_parallel(*[lambda s=source: self.restore_history(rebuild, s, through)
                      for source in HISTORY_TABLES])
        # The report reads the tables just written instead of recomputing them.
        self._write_report(self.report_from_tables(through, report_dt), through)
        self.write_marks(through, rebuild.marks_after(through))

    def restore_transaction_facts(self, rebuild, through: dt.date) -> None:
        facts = rebuild.facts.where(F.col("business_date") <= date_literal(through))
        self._write_days(facts.select(*FACT_COLUMNS).sortWithinPartitions(
            "business_date", "card_num", "trans_date"), "fact_transactions", "business_date",
            rebuild.first_day, through)

    def restore_blacklist_facts(self, rebuild, through: dt.date) -> None:
        loads = rebuild.blacklist_loads.where(F.col("business_date") <= date_literal(through))
        self._write_days(loads, "fact_passport_blacklist", "business_date", rebuild.first_day, through)

    def restore_history(self, rebuild, source: str, through: dt.date) -> None:
        self._write(rebuild.history_after(source, through), HISTORY_TABLES[source],
                    f"as_of={through.isoformat()}")

    def restore_marks(self, rebuild) -> DataFrame:
        """Write the marks after every night of the rebuild; return them by business day."""
        marks = rebuild.watermark_history().withColumnRenamed("business_date", "as_of")
        self._write_days(marks.coalesce(1), "watermarks", "as_of", rebuild.first_day, rebuild.last_day)
        stored = schemas.with_fields(schemas.WATERMARKS, ("as_of", schemas.D))
        return self._read("watermarks", schema=stored).select(
            F.col("as_of").alias("business_date"), "source", "last_update_dt")

    def adopt_histories(self, histories: dict[str, DataFrame], marks: dict[str, dt.datetime | None], day: dt.date) -> None:
        """Take over histories built elsewhere as the state after night ``day``, from which nights can go on."""
        in_parallel(*[lambda s=source, h=h: self._write(h, HISTORY_TABLES[s], f"as_of={day.isoformat()}")
                      for source, h in histories.items()])
        self.write_marks(day, {"blacklist": FILE_MARK_START, "transactions": FILE_MARK_START} | marks)

    def restore_staging(self, tables: DropTables, first: dt.date, last: dt.date) -> None:
        """Write the drops that the nights ``first .. last`` staged, so that they can be corrected."""
        for name, drops in (("transactions", tables.transactions), ("terminals", tables.terminals),
                            ("blacklist", tables.blacklist)):
            dated = drops.withColumn("as_of", business_date_of_file("file_name"))
            self._write_days(dated.where(F.col("as_of").between(date_literal(first), date_literal(last))),
                             f"staging/{name}", "as_of", first, last)

    # ------------------------------------------------------------------ nightly load
    def _previous_night(self, day: dt.date) -> dt.date:
        prev = day - dt.timedelta(days=1)
        committed = self.committed_days()
        if prev not in committed:
            last = committed[-1] if committed else None
            raise RuntimeError(f"night {day} needs the committed state of {prev}; "
                               f"the last committed night is {last}")
        return prev

    def stage(self, inputs: NightInputs, day: dt.date) -> NightInputs:
        """Replace the night's staging tables and read them back (frozen inputs)."""
        tag = f"as_of={day.isoformat()}"
        named = {"transactions": inputs.lines, "terminals": inputs.terminals,
                 "blacklist": inputs.blacklist, **self.without_erased_data(inputs.sources)}
        present = [(n, df) for n, df in named.items() if df is not None]
        read = in_parallel(*[lambda n=n, df=df: self._write_read(df, "staging", n, tag)
                             for n, df in present])
        got = dict(zip([n for n, _ in present], read))
        return NightInputs(got["transactions"], got.get("terminals"), got.get("blacklist"),
                           {n: got[n] for n in inputs.sources})

    def load_transaction_facts(self, staged: NightInputs, day: dt.date) -> DataFrame:
        """Write the fact partition of ``day`` (replacing a rerun's) and the quarantine."""
        tag = f"business_date={day.isoformat()}"
        parsed = parse_transaction_lines(staged.lines)
        # Narrowed to tonight's ids first, so the ids of all earlier facts are not shuffled
        # while tonight's lines are few enough to broadcast.
        repeated = ids_in_range(self.facts(before=day), parsed).join(parsed.select("trans_id"), "trans_id", "left_semi")
        new = first_deliveries(parsed).join(repeated, "trans_id", "left_anti")
        # Sorted by card, so each row group covers a narrow card range and a scan for
        # a few cards' whole history skips the rest (Parquet min/max statistics).
        in_parallel(
            lambda: self._write(new.select(*[c for c in FACT_COLUMNS if c != "business_date"])
                                .sortWithinPartitions("card_num", "trans_date"),
                                "fact_transactions", tag),
            lambda: self._write(validate_transactions(staged.lines), "quarantine", tag))
        return self._read_days("fact_transactions", [day], schemas.FACT_TRANSACTIONS)

    def load_blacklist_facts(self, staged: NightInputs, day: dt.date,
                             mark: dt.datetime | None) -> DataFrame:
        """Append the day's listings dated after the blacklist mark."""
        tag = f"business_date={day.isoformat()}"
        if staged.blacklist is None:
            rows = self.spark.createDataFrame([], schemas.FACT_BLACKLIST)
        else:
            cut = (mark or FILE_MARK_START).date()
            rows = staged.blacklist.where(F.col("entry_dt") > date_literal(cut)).select(
                "passport_num", "entry_dt").distinct()
        self._write(rows, "fact_passport_blacklist", tag)
        return self._read_days("fact_passport_blacklist", [day], schemas.FACT_BLACKLIST_LOADED)

    def update_histories(self, staged: NightInputs, day: dt.date, prev: dt.date,
                         marks: dict[str, dt.datetime | None], track_terminal_changes: bool = True,
                         allow_empty_snapshot: bool = False) -> dict[str, dt.datetime | None]:
        """Write the four histories after night ``day``; return the dimension marks."""
        def dimension(d):
            hist = self.history(d.source, prev)
            added = dimension_changes(hist, staged.sources[d.source], d, day, marks.get(d.source))
            return self._add_versions(d.source, hist, added, d.out_key, d.out_attrs, day)

        def terminals():
            hist = self.history("terminals", prev)
            # A file without lines says nothing about terminals, like a missing one.
            if staged.terminals is None or (not allow_empty_snapshot and staged.terminals.isEmpty()):
                added = hist.drop("effective_to").where(F.lit(False))
            else:
                snapshot = staged.terminals.groupBy(TERMINAL_KEY).agg(
                    F.max(F.struct(*TERMINAL_ATTRS)).alias("_a")).select(TERMINAL_KEY, "_a.*")
                added = snapshot_changes(hist, snapshot, TERMINAL_KEY, TERMINAL_ATTRS, day, track_terminal_changes)
            self._add_versions("terminals", hist, added, TERMINAL_KEY, TERMINAL_ATTRS, day)

        found = in_parallel(*[lambda d=d: dimension(d) for d in DIMENSIONS], terminals)
        return {d.source: _advance(marks.get(d.source), m) for d, m in zip(DIMENSIONS, found)}

    def _add_versions(self, source: str, prev: DataFrame, added: DataFrame, key: str,
                      attrs: tuple[str, ...], day: dt.date) -> dt.datetime | None:
        """Write the rows a night adds to a history, and the histories of the keys they touch.

        Returns the latest change among the added versions (tombstones aside).
        """
        table, tag = HISTORY_TABLES[source], f"as_of={day.isoformat()}"
        added = self._write_read(added, "staging", f"new_{source}", tag)
        self.write_history_changes(source, touched_histories(prev, added, key, attrs), day.isoformat())
        copies = [d for d in self._days(table, "as_of") if d < day]
        if (day - copies[-1]).days >= NIGHTS_PER_COPY:
            touched = self._history_changes(source, [day.isoformat()])
            self._write(with_later_histories(prev, touched, key, "as_of"), table, tag)
        return added.where(F.col("deleted_flg") == 0).agg(F.max("effective_from")).first()[0]

    def daily_load(self, inputs: NightInputs, day: dt.date) -> DataFrame:
        """The whole night: stage, facts, histories with deletions, then marks.

        Returns the marks after the night. Rerunning a night repeats it exactly.
        """
        prev = self._previous_night(day)
        marks = self.marks(prev)
        staged = self.stage(inputs, day)
        facts, loaded_bl, new = in_parallel(
            lambda: self.load_transaction_facts(staged, day),
            lambda: self.load_blacklist_facts(staged, day, marks.get("blacklist")),
            lambda: self.update_histories(staged, day, prev, marks))
        new["blacklist"], new["transactions"] = marks.get("blacklist"), marks.get("transactions")
        new = self.with_file_marks(new, {"transactions": facts, "blacklist": loaded_bl})
        self.write_marks(day, new)
        return self.marks_table(day)

    def with_file_marks(self, marks: dict[str, dt.datetime | None],
                        loaded: dict[str, DataFrame]) -> dict[str, dt.datetime | None]:
        """Marks advanced to the latest time among the rows a night loaded from files."""
        time = {"transactions": F.col("trans_date"), "blacklist": F.to_timestamp_ntz(F.col("entry_dt"))}
        latest = [df.agg(F.max(time[source]).alias("m")).select(F.lit(source).alias("source"), "m")
                  for source, df in loaded.items()]
        found = {r["source"]: r["m"] for r in reduce(DataFrame.unionByName, latest).collect()}
        return marks | {source: _advance(marks.get(source), m) for source, m in found.items()}

    # ----------------------------------------------------------------- the report
    def _write_report(self, rows: DataFrame, night: dt.date | str,
                      dates: list[dt.date] | None = None) -> None:
        """Write report rows (with ``trans_id`` and ``card_num``) of the dates a night or correction owns."""
        tag = f"as_of={night}"
        with_date = rows.select(*STORED_REPORT.fieldNames()).withColumn(
            "event_date", F.to_date("event_dt"))
        if dates is not None:
            listed = (self._literal_rows([F.struct(date_literal(d).alias("event_date")) for d in dates]) if dates
                      else self.spark.createDataFrame([], schemas.struct(("event_date", schemas.D))))
            in_parallel(lambda: self._write(with_date, "rep_fraud", tag, partition_by="event_date"),
                        lambda: self._write(listed, "rep_fraud_dates", tag))
            return
        # Dates listed from the written partitions, so the rows are computed once.
        self._write(with_date, "rep_fraud", tag, partition_by="event_date")
        listed = self._read("rep_fraud", tag, schema=STORED_DATED).select("event_date").distinct()
        self._write(listed.coalesce(1), "rep_fraud_dates", tag)

    def report_rows(self, before: dt.date | str | None = None) -> DataFrame:
        """Stored report rows as they stand, with ``trans_id`` and ``card_num``.

        Per date, the rows of the latest night or correction that listed the date (before ``before``).
        """
        nights = [t for t in self._tags("rep_fraud_dates", "as_of") if before is None or t < str(before)]
        written = [t for t in self._tags("rep_fraud", "as_of") if t in nights]
        if not written:
            return self.spark.createDataFrame([], STORED_REPORT)
        lists = self.spark.read.schema(REPORT_DATES).option(
            "basePath", self.path("rep_fraud_dates")).parquet(
            *[self.path("rep_fraud_dates", f"as_of={t}") for t in nights])
        latest = lists.groupBy("event_date").agg(F.max("as_of").alias("as_of"))
        rows = self.spark.read.schema(REPORT_ROWS).option("basePath", self.path("rep_fraud")).parquet(
            *[self.path("rep_fraud", f"as_of={t}") for t in written])
        # One row per (date, night) pair: bounded by the calendar, safe to broadcast.
        return rows.join(F.broadcast(latest), ["event_date", "as_of"]).select(
            *STORED_REPORT.fieldNames())

    def current_report(self, before: dt.date | str | None = None) -> DataFrame:
        """The report as it stands, in its published columns."""
        return self.report_rows(before).select(*schemas.REP_FRAUD.fieldNames())

    def _changed_keys(self, source: str, day: dt.date, tag: str | None = None) -> DataFrame:
        """Keys of a history that night ``day`` (or the write ``tag``) touched, and from when: ``k, start``.

        ``start`` is NULL when the key is first seen, since its first version also covers
        earlier facts.
        """
        tonight = F.col(RUN_DATE) == date_literal(day)
        return self._history_changes(source, [tag or day.isoformat()]).groupBy(F.col(HISTORY_KEYS[source]).alias("k")).agg(
            F.min(F.when(tonight, F.col("effective_from"))).alias("s"), F.min(RUN_DATE).alias("_first_run"),
        ).where(F.col("s").isNotNull()).select(
            "k", F.when(F.col("_first_run") == date_literal(day), F.lit(None)).otherwise(F.col("s")).alias("start"))

    def changed_card_keys(self, day: dt.date, tag: str | None = None) -> DataFrame:
        """Cards whose account or holder data night ``day`` (or the write ``tag``) changed, from when."""
        cards_h = self.history("cards", day).select(F.rtrim("card_num").alias("card_key"),
                                                    "account_num")
        accts_h = self.history("accounts", day).select("account_num", "client")
        card_keys = self._changed_keys("cards", day, tag).select(F.rtrim("k").alias("card_key"), "start")
        acct = self._changed_keys("accounts", day, tag).join(
            cards_h, F.col("k") == F.col("account_num")).select("card_key", "start")
        holder = self._changed_keys("clients", day, tag).join(accts_h, F.col("k") == F.col("client")).join(
            cards_h, "account_num").select("card_key", "start")
        return card_keys.unionByName(acct).unionByName(holder)

    def cards_of_passports(self, day: dt.date, listed: DataFrame) -> DataFrame:
        """``card_key, start`` of the cards whose holders ever had one of the ``listed`` passports."""
        passports = listed.select("passport_num", F.to_timestamp_ntz(F.col("entry_dt")).alias("start"))
        accounts = self.history("accounts", day).select("account_num", F.col("client").alias("client_id"))
        return (passports.join(self.history("clients", day).select("client_id", "passport_num"), "passport_num")
                .join(accounts, "client_id").join(self.history("cards", day), "account_num")
                .select(F.rtrim("card_num").alias("card_key"), "start"))

    def affected_cards(self, day: dt.date, new_facts: DataFrame, facts: DataFrame) -> DataFrame:
        """Cards whose report rows night ``day`` may change, and from which time.

        A report row depends only on its own card's transactions, holder data and
        terminal cities. So the rows that can change are those of cards with new
        transactions (from an hour before the first, whose predecessor's city rule
        sees it), of cards whose card, account or holder data changed or was first
        seen (from the change, or from the start), of cards that used a changed
        terminal (from an hour before), and of holders with a new blacklist entry.
        """
        listed = self.blacklist_facts(day).where(F.col("business_date") == date_literal(day))
        card_keys = self.changed_card_keys(day).unionByName(self.cards_of_passports(day, listed))
        return self.cards_affected_by(new_facts, card_keys, self._changed_keys("terminals", day), facts)

    def cards_affected_by(self, changed_facts: DataFrame, card_keys: DataFrame, term_keys: DataFrame,
                          facts: DataFrame) -> DataFrame:
        """``card_key, from_ts``: cards whose report rows changed facts, cards or terminals may change.

        ``card_keys`` has ``card_key, start`` and ``term_keys`` has ``k, start``; a NULL
        start is the beginning of time.
        """
        term_keys = term_keys.withColumnRenamed("k", "term_key")
        ts = F.col("trans_date")
        hour = F.expr("INTERVAL 1 HOUR")
        floor = ts_literal(FILE_MARK_START)
        timed = changed_facts.where(ts.isNotNull() & F.col("card_num").isNotNull())
        by_new = timed.groupBy(F.col("card_num").alias("card_key")).agg(
            (F.min(ts) - hour).alias("from_ts"))
        by_card = card_keys.select("card_key", F.coalesce("start", floor).alias("from_ts"))
        # A literal lower bound lets the scan skip row groups of older facts (Parquet
        # statistics); a terminal first seen tonight needs all of its facts.
        bound = term_keys.agg(F.min("start").alias("lo"),
                              F.max(F.col("start").isNull().cast("int")).alias("open")).first()
        used = facts if bound["open"] == 1 else _since(facts, bound["lo"])
        used = used.where(ts.isNotNull() & F.col("card_num").isNotNull()).select(
            "card_num", "terminal", "trans_date")
        by_term = used.join(term_keys, (F.col("terminal") == F.col("term_key"))
                            & (F.col("start").isNull() | (ts >= F.col("start")))).groupBy(
            F.col("card_num").alias("card_key")).agg((F.min(ts) - hour).alias("from_ts"))
        return by_new.unionByName(by_card).unionByName(by_term).groupBy("card_key").agg(
            F.min("from_ts").alias("from_ts"))

    def affected_rows(self, day: dt.date, affected: DataFrame, facts: DataFrame,
                      report_dt: dt.date) -> DataFrame:
        """Report rows of the affected cards' transactions from their ``from_ts``.

        Transactions from twenty minutes earlier are read as rule context; the rows
        themselves equal those of a full report.
        """
        scoped = _affected_scan(facts, affected, F.expr("INTERVAL 20 MINUTES"))
        return _within(self.report_from_tables(day, report_dt, scoped), affected)

    def report_from_tables(self, day: dt.date, report_dt: dt.date,
                           facts: DataFrame | None = None) -> DataFrame:
        """Report rows (with keys) of ``facts`` (default: all loaded through ``day``)
        against the histories and blacklist as stored after night ``day``."""
        if facts is None:
            facts = self.facts(through=day)
        ts = F.col("trans_date")
        profile = fraud.card_profile(self.history("cards", day), self.history("accounts", day),
                                     self.history("clients", day))
        bl = fraud.blacklist_first_entries(self.blacklist_facts(day))
        rows = fraud.neighboured_transactions(facts.where(ts.isNotNull()), profile, self.history("terminals", day), bl)
        if self._tags("erased_holders", "as_of"):
            rows = with_erased_holders(rows, self.erased_holders())
        return fraud.report_rows(fraud.classify(rows), report_dt, keys=True)

    def daily_report(self, day: dt.date, report_dt: dt.date) -> DataFrame:
        """Replace the report dates night ``day`` changes; return their rows.

        Only the affected cards' rows are recomputed (``affected_cards``) and compared
        with the stored ones. Dates D-1 and D are always rewritten, and so is every
        earlier date where a row changed (late or redelivered transactions, keys first
        seen after their transactions, backdated blacklist entries). A rewritten date
        is replaced as a whole, also when it becomes empty: its unaffected stored rows
        plus its recomputed rows.
        """
        return self.publish_night(day, *self.recomputed_night(day, report_dt))

    def recomputed_night(self, day: dt.date, report_dt: dt.date) -> tuple[DataFrame, DataFrame]:
        """The cards night ``day`` affects and their recomputed report rows; needs no other night's report."""
        if day not in self.committed_days():
            raise RuntimeError(f"night {day} has no committed load")
        facts = self.facts(through=day)
        new_facts = self._read_days("fact_transactions", [day], schemas.FACT_TRANSACTIONS)
        return self.recomputed(day, day, self.affected_cards(day, new_facts, facts), facts, report_dt)

    def publish_night(self, day: dt.date, affected: DataFrame, fresh: DataFrame) -> DataFrame:
        """Put the recomputed rows of night ``day`` into the report that the night before left."""
        return self.publish(day, affected, fresh, [day - dt.timedelta(days=1), day])

    def replace_report(self, tag: dt.date | str, night: dt.date, affected: DataFrame, facts: DataFrame,
                       report_dt: dt.date, always: list[dt.date]) -> DataFrame:
        """Recompute the affected cards' rows; replace the dates ``always`` and those that change.

        ``tag`` names the night or correction that owns the new rows; the histories are those
        after ``night``. Returns the rows of the replaced dates.
        """
        return self.publish(tag, *self.recomputed(tag, night, affected, facts, report_dt), always)

    def recomputed(self, tag: dt.date | str, night: dt.date, affected: DataFrame, facts: DataFrame,
                   report_dt: dt.date) -> tuple[DataFrame, DataFrame]:
        """The affected cards and their recomputed report rows, both written under ``tag``."""
        as_of = f"as_of={tag}"
        affected = self._write_read(affected, "staging", "affected_cards", as_of)
        # Written once: both the comparison and the rewrite read the recomputed rows.
        return affected, self._write_read(self.affected_rows(night, affected, facts, report_dt),
                                          "staging", "affected_rows", as_of)

    def publish(self, tag: dt.date | str, affected: DataFrame, fresh: DataFrame, always: list[dt.date]) -> DataFrame:
        """Replace the dates ``always`` and those on which ``fresh`` differs from the stored report."""
        stored = self.report_rows(before=tag)
        old = _within(stored, affected)
        changed = [r["event_date"] for r in changed_dates(old, fresh).collect()]
        out_dates = sorted({*always, *changed})
        on_dates = F.to_date("event_dt").isin(*[date_literal(d) for d in out_dates]) if out_dates else F.lit(False)
        kept = stored.where(on_dates).join(
            affected, (F.col("card_num") == F.col("card_key")) & (F.col("event_dt") >= F.col("from_ts")),
            "left_anti")
        self._write_report(kept.unionByName(fresh.where(on_dates).select(*kept.columns)), tag, out_dates)
        return self._read("rep_fraud", f"as_of={tag}", schema=STORED_DATED).select(*schemas.REP_FRAUD.fieldNames())

    def daily_run(self, inputs: NightInputs, day: dt.date, report_dt: dt.date) -> DataFrame:
        """The nightly entry point: load (committed first), then report."""
        self.daily_load(inputs, day)
        return self.daily_report(day, report_dt)

    # ------------------------------------------------------------ consumed files
    def record_consumed(self, rows: DataFrame, batch_id: int) -> None:
        """Files a stream batch consumed, with the lines read (replaced on replay)."""
        self._write(rows.coalesce(1), "consumed_files", f"batch={batch_id}")

    def consumed_files(self) -> DataFrame:
        from cardledger.streaming.file_stream import CONSUMED

        batches = self._tags("consumed_files", "batch")
        if not batches:
            return self.spark.createDataFrame([], CONSUMED)
        return self.spark.read.schema(CONSUMED).parquet(
            *[self.path("consumed_files", f"batch={b}") for b in batches])

    def consumed_paths(self, day: dt.date) -> dict[str, list[str]]:
        rows = self.consumed_files().where(F.col("business_date") == date_literal(day)).collect()
        out: dict[str, list[str]] = {}
        for r in rows:
            out.setdefault(r["kind"], []).append(r["path"])
        return out

    def row_counts(self) -> DataFrame:
        """Rows per warehouse table as it stands (latest night's history and marks)."""
        last = self.last_committed()
        counts = [("fact_transactions", self.facts().count()),
                  ("fact_passport_blacklist", self.blacklist_facts().count())]
        for source, table in HISTORY_TABLES.items():
            counts.append((table, self.history(source, last).count()))
        counts.append(("watermarks", self.marks_table(last).count()))
        counts.append(("rep_fraud", self.current_report().count()))
        return self.spark.createDataFrame(counts, "target string, row_count bigint")


def changed_dates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Event dates whose multiset of published report rows differs (``report_dt`` aside).

    Each row counts +1 before and -1 after; a row whose count does not net to zero
    differs. One aggregation (combined map-side) instead of two set differences.
    """
    cols = [c for c in schemas.REP_FRAUD.fieldNames() if c != "report_dt"]
    signed = before.select(*cols, F.lit(1).alias("_n")).unionByName(
        after.select(*cols, F.lit(-1).alias("_n")))
    return signed.groupBy(*cols).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0).select(
        F.to_date("event_dt").alias("event_date")).distinct()


def ids_in_range(facts: DataFrame, lines: DataFrame) -> DataFrame:
    """Ids of ``facts`` between the least and the greatest id of ``lines``.

    Ids mostly grow with time, so Parquet statistics let the scan skip the days whose ids
    all lie outside; where they don't grow, more is read and the result is the same.
    """
    least, greatest = lines.agg(F.min("trans_id"), F.max("trans_id")).first()
    return facts.select("trans_id").where(F.col("trans_id").between(F.lit(least), F.lit(greatest)))


def _since(facts: DataFrame, since: dt.datetime | None, slack=None) -> DataFrame:
    """Facts at or after ``since`` (less ``slack``); none when there is no bound."""
    if since is None:
        return facts.where(F.lit(False))
    bound = ts_literal(since.replace(microsecond=0))
    return facts.where(F.col("trans_date") >= (bound if slack is None else bound - slack))


def _affected_scan(facts: DataFrame, affected: DataFrame, slack) -> DataFrame:
    """Facts of the affected cards from each card's ``from_ts``, less ``slack``.

    The earliest such time is also a literal filter, so that Parquet statistics can
    skip older row groups. A card first seen tonight is affected from the start of
    history and needs all its facts.
    """
    earliest = affected.agg(F.min("from_ts")).first()[0]
    if earliest is None:
        return facts.where(F.lit(False))
    recent = facts.where(F.col("trans_date") >= ts_literal(earliest.replace(microsecond=0)) - slack)
    return recent.join(affected, (F.col("card_num") == F.col("card_key"))
                       & (F.col("trans_date") >= F.col("from_ts") - slack), "left_semi")


def _within(rows: DataFrame, affected: DataFrame) -> DataFrame:
    """Report rows of the affected cards at or after each card's ``from_ts``."""
    cond = (F.col("card_num") == F.col("card_key")) & (F.col("event_dt") >= F.col("from_ts"))
    return rows.join(affected, cond, "left_semi")


def in_parallel(*tasks):
    """Run independent Spark actions concurrently (one job each); results in order.

    The nightly job writes many small tables that do not depend on each other;
    submitting them together keeps the cluster busy instead of paying each job's
    scheduling and commit latency in turn.
    """
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(8, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def _next_tag(day: dt.date) -> str:
    """Follows the tags of night ``day`` and of the corrections made after it."""
    return (day + dt.timedelta(days=1)).isoformat()


def _ts_or_null(value: dt.datetime | None) -> Column:
    return F.lit(None).cast("timestamp_ntz") if value is None else ts_literal(value)


def _advance(old: dt.datetime | None, new: dt.datetime | None) -> dt.datetime | None:
    """A mark never moves back, and an empty batch leaves it unchanged."""
    if new is None:
        return old
    if old is None:
        return new
    return max(old, new)


def backfill(wh: Warehouse, tables: DropTables, first_day: dt.date, last_day: dt.date,
             report_dt: dt.date) -> DataFrame:
    """Bootstrap, then every night of the span in order.

    A night's load is committed before the next one starts. Its report needs no later load and
    only its last step needs the report before it, so reports are recomputed while the next
    nights load, and published in order. A stopped backfill resumes with the first night that
    has no marks or no report, and repeats no committed load.
    """
    if wh.last_committed() is None:
        wh.bootstrap(tables, first_day)
    loaded = set(wh.committed_days())
    nights = days_between(first_day, last_day)
    while nights and nights[0] in loaded and wh.report_written(nights[0]):
        nights.pop(0)
    files = files_by_day(tables)
    published: list[Future] = []
    with ThreadPoolExecutor(REPORTS_AT_ONCE) as recompute, ThreadPoolExecutor(1) as publish:
        for i, day in enumerate(nights):
            if i > REPORTS_AT_ONCE:
                published[i - REPORTS_AT_ONCE - 1].result()
            if day not in loaded:
                wh.daily_load(night_inputs_from_tables(tables, day, files), day)
            rows = recompute.submit(wh.recomputed_night, day, report_dt)
            published.append(publish.submit(lambda day=day, rows=rows: wh.publish_night(day, *rows.result())))
        for report in published:
            report.result()
    return wh.current_report()
