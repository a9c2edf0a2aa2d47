"""Take over the histories of a job that never closed deleted rows.

Such tables hold, for every key that was ever deleted, versions that all end at
``OPEN_END`` and one or more tombstones that start there. ``adopt_legacy_histories`` gives
every version its validity back, settles what was deleted by the source's present state,
and writes the result as the state from which the nightly job goes on.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.operators.history import TERMINAL_ATTRS, TERMINAL_KEY, repaired_history
from cardledger.operators.source_state import CHANGE_DT, DIMENSIONS
from cardledger.plans.rebuild import HISTORY_KEYS
from cardledger.plans.warehouse import Warehouse

HISTORY_ATTRS = {d.source: d.out_attrs for d in DIMENSIONS} | {"terminals": TERMINAL_ATTRS}


def adopt_legacy_histories(wh: Warehouse, damaged: dict[str, DataFrame], states: dict[str, DataFrame],
                           day: dt.date) -> DataFrame:
    """Repair four histories at ``day`` 00:00, write them and the marks, and list every version.

    ``damaged`` and ``states`` are by source: cards, accounts, clients and terminals. States
    are the operational tables as read at that time (``source_state``) and the latest terminal
    file, one row per terminal. Returns ``source, key, effective_from, effective_to, deleted_flg``.
    """
    before = day - dt.timedelta(days=1)
    renames = {d.source: d.renames() for d in DIMENSIONS} | {"terminals": {c: c for c in (TERMINAL_KEY, *TERMINAL_ATTRS)}}
    present = {s: state.select(*[F.col(a).alias(b) for a, b in renames[s].items()]) for s, state in states.items()}
    histories = {s: repaired_history(damaged[s], present[s], HISTORY_KEYS[s], HISTORY_ATTRS[s], day) for s in damaged}
    marks = {d.source: states[d.source].agg(F.max(CHANGE_DT)).first()[0] for d in DIMENSIONS}
    wh.adopt_histories(histories, marks, before)
    return reduce(DataFrame.unionByName, [
        wh.history(s, before).select(F.lit(s).alias("source"), F.col(HISTORY_KEYS[s]).alias("key"),
                                     "effective_from", "effective_to", "deleted_flg") for s in damaged])
