"""Reference SQL (DuckDB dialect) for the named queries, over the input tables as views.

Each statement restates what a query returns in the plainest form SQL allows, for
use as an independent check: histories are simulated night by night from explicit
source states (every night's state is materialised, which is fine at test scale
and nowhere else), as-of lookups are separate range joins, and card neighbours
are one window per card. Parameters follow ``cardledger.plans.queries``: the span
comes from the file names, the day is the span's last day, the report date the
day after it.
"""

from __future__ import annotations

OPEN_END_SQL = "TIMESTAMP '5999-12-01 00:00:00'"
_FILE_DAY = "CAST(strptime(regexp_extract({col}, '([0-9]{{8}})', 1), '%Y%m%d') AS DATE)"


def file_day(col: str = "file_name") -> str:
    return _FILE_DAY.format(col=col)


_AMOUNT_TEXT = "replace(regexp_replace(amt, '[\\s ]', '', 'g'), ',', '.')"

# Span, parameters and night instants.
PARAMS = f"""
span AS (
  SELECT min(d) AS first_day, max(d) AS last_day,
         CAST(date_diff('day', min(d), max(d)) + 1 AS INTEGER) AS n_runs
  FROM (SELECT {file_day()} AS d FROM card_txn
        UNION ALL SELECT {file_day()} FROM terminal_drop
        UNION ALL SELECT {file_day()} FROM blacklist_drop)
),
params AS (
  SELECT first_day, last_day, n_runs, last_day AS the_day,
         CAST(last_day + 1 AS DATE) AS report_dt, CAST(first_day AS TIMESTAMP) AS t0,
         CAST(first_day + CAST(n_runs // 2 AS INTEGER) AS TIMESTAMP) + INTERVAL 12 HOUR AS state_instant
  FROM span
),
runs AS (
  SELECT g.r, p.t0 + to_days(CAST(g.r AS INTEGER)) AS t,
         CAST(p.first_day + CAST(g.r - 1 AS INTEGER) AS DATE) AS run_date
  FROM params p, (SELECT unnest(range(0, (SELECT n_runs FROM params) + 1)) AS r) g
)"""

LINES = f"""
lines AS (
  SELECT nullif(trans_id, '') AS trans_id, CAST(trans_date AS TIMESTAMP) AS trans_date,
         CASE WHEN regexp_matches({_AMOUNT_TEXT}, '^[+-]?[0-9]+([.][0-9]+)?$')
              THEN TRY_CAST({_AMOUNT_TEXT} AS DECIMAL(10,2)) END AS amt,
         nullif(card_num, '') AS card_num, nullif(oper_type, '') AS oper_type,
         nullif(oper_result, '') AS oper_result, nullif(terminal, '') AS terminal, file_name,
         {file_day()} AS business_date
  FROM card_txn
),
facts AS (
  SELECT trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal, business_date
  FROM (SELECT *, row_number() OVER (PARTITION BY trans_id ORDER BY file_name) AS rk FROM lines)
  WHERE rk = 1
)"""


def dimension_history(prefix: str, log: str, key: str, attrs: list[str], tie: str,
                      out_key: str, out_attrs: list[str]) -> str:
    """Night-by-night simulation of a card, account or holder history."""
    rest = [a for a in attrs if a != tie]
    order = ", ".join([f"i.{tie} DESC NULLS LAST"] + [f"i.{a} DESC NULLS LAST" for a in rest]
                      + ["i.create_dt DESC NULLS LAST", "i.update_dt DESC NULLS LAST",
                         "i.removed_dt DESC NULLS LAST"])
    cols = ", ".join(attrs)

    def sel(t: str) -> str:
        return ", ".join(f"{t}.{a} AS {o}" for a, o in zip(attrs, out_attrs))

    return f"""
{prefix}_imgs AS (
  SELECT DISTINCT {key}, {cols}, create_dt, update_dt, removed_dt,
         coalesce(update_dt, create_dt) AS ct
  FROM {log}
),
{prefix}_state AS (
  SELECT runs.r, runs.t, runs.run_date, i.*,
         row_number() OVER (PARTITION BY runs.r, i.{key} ORDER BY i.ct DESC, {order}) AS rk
  FROM runs JOIN {prefix}_imgs i ON i.ct < runs.t
),
{prefix}_present AS (
  SELECT * FROM {prefix}_state WHERE rk = 1 AND (removed_dt IS NULL OR removed_dt >= t)
),
{prefix}_marks AS (
  SELECT r, max(m) OVER (ORDER BY r ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mark
  FROM (SELECT runs.r, max(p.ct) AS m FROM runs LEFT JOIN {prefix}_present p ON p.r = runs.r
        GROUP BY runs.r)
),
{prefix}_staged AS (
  SELECT p.* FROM {prefix}_present p LEFT JOIN {prefix}_marks m ON m.r = p.r - 1
  WHERE p.r = 0 OR m.mark IS NULL OR p.ct > m.mark
),
{prefix}_versions AS (
  SELECT p.{key} AS {out_key}, {sel('p')}, p.ct AS effective_from, 0 AS deleted_flg, p.run_date
  FROM {prefix}_staged p
),
{prefix}_tombs AS (
  SELECT prev.{key} AS {out_key}, {sel('prev')},
         CASE WHEN prev.ct >= prev.t THEN prev.ct + INTERVAL 1 SECOND ELSE prev.t END AS effective_from,
         1 AS deleted_flg, nxt.run_date
  FROM {prefix}_present prev JOIN runs nxt ON nxt.r = prev.r + 1
  WHERE NOT EXISTS (SELECT 1 FROM {prefix}_present cur
                    WHERE cur.r = prev.r + 1 AND cur.{key} = prev.{key})
),
{prefix}_hist AS (
  SELECT {out_key}, {", ".join(out_attrs)}, effective_from,
         coalesce(lead(effective_from) OVER (PARTITION BY {out_key} ORDER BY effective_from)
                  - INTERVAL 1 DAY, {OPEN_END_SQL}) AS effective_to,
         deleted_flg, run_date
  FROM (SELECT * FROM {prefix}_versions UNION ALL SELECT * FROM {prefix}_tombs)
)"""


CLIENT_ATTRS = ["last_name", "first_name", "patronymic", "date_of_birth", "passport_num",
                "passport_valid_to", "phone"]
HISTORIES = ",".join([
    dimension_history("card", "bank_cards", "card_num", ["account"], "account", "card_num",
                      ["account_num"]),
    dimension_history("acct", "bank_accounts", "account", ["valid_to", "client"], "valid_to",
                      "account_num", ["valid_to", "client"]),
    dimension_history("cl", "bank_clients", "client_id", CLIENT_ATTRS, "phone", "client_id",
                      CLIENT_ATTRS),
])

_T_ATTRS = "terminal_type, terminal_city, terminal_address"
TERMINALS = f"""
tsnap AS (
  SELECT DISTINCT terminal_id, {_T_ATTRS}, {file_day()} AS d FROM terminal_drop
),
tdays AS (
  SELECT d, row_number() OVER (ORDER BY d) AS idx
  FROM (SELECT DISTINCT d FROM tsnap, params WHERE d BETWEEN first_day AND last_day)
),
tpres AS (SELECT s.*, td.idx FROM tsnap s JOIN tdays td USING (d)),
term_versions AS (
  SELECT c.terminal_id, c.terminal_type, c.terminal_city, c.terminal_address,
         CAST(c.d AS TIMESTAMP) AS effective_from, 0 AS deleted_flg, c.d AS run_date
  FROM tpres c LEFT JOIN tpres p ON p.terminal_id = c.terminal_id AND p.idx = c.idx - 1
  WHERE p.terminal_id IS NULL OR p.terminal_type IS DISTINCT FROM c.terminal_type
     OR p.terminal_city IS DISTINCT FROM c.terminal_city
     OR p.terminal_address IS DISTINCT FROM c.terminal_address
),
term_tombs AS (
  SELECT p.terminal_id, p.terminal_type, p.terminal_city, p.terminal_address,
         CAST(nd.d AS TIMESTAMP) AS effective_from, 1 AS deleted_flg, nd.d AS run_date
  FROM tpres p JOIN tdays nd ON nd.idx = p.idx + 1
  LEFT JOIN tpres c ON c.terminal_id = p.terminal_id AND c.idx = p.idx + 1
  WHERE c.terminal_id IS NULL
),
term_hist AS (
  SELECT terminal_id, {_T_ATTRS}, effective_from,
         coalesce(lead(effective_from) OVER (PARTITION BY terminal_id ORDER BY effective_from)
                  - INTERVAL 1 DAY, {OPEN_END_SQL}) AS effective_to, deleted_flg, run_date
  FROM (SELECT * FROM term_versions UNION ALL SELECT * FROM term_tombs)
),
tio_first AS (SELECT terminal_id, min(idx) AS i1 FROM tpres GROUP BY terminal_id),
tio_versions AS (
  SELECT p.terminal_id, p.terminal_type, p.terminal_city, p.terminal_address,
         CAST(p.d AS TIMESTAMP) AS effective_from, 0 AS deleted_flg, p.d AS run_date
  FROM tpres p JOIN tio_first f ON f.terminal_id = p.terminal_id AND p.idx = f.i1
),
tio_gap AS (
  SELECT f.terminal_id, min(td.idx) AS gi
  FROM tio_first f JOIN tdays td ON td.idx > f.i1
  LEFT JOIN tpres p ON p.terminal_id = f.terminal_id AND p.idx = td.idx
  WHERE p.terminal_id IS NULL GROUP BY f.terminal_id
),
tio_tombs AS (
  SELECT v.terminal_id, v.terminal_type, v.terminal_city, v.terminal_address,
         CAST(td.d AS TIMESTAMP) AS effective_from, 1 AS deleted_flg, td.d AS run_date
  FROM tio_gap g JOIN tdays td ON td.idx = g.gi JOIN tio_versions v ON v.terminal_id = g.terminal_id
),
term_io_hist AS (
  SELECT terminal_id, {_T_ATTRS}, effective_from,
         coalesce(lead(effective_from) OVER (PARTITION BY terminal_id ORDER BY effective_from)
                  - INTERVAL 1 DAY, {OPEN_END_SQL}) AS effective_to, deleted_flg, run_date
  FROM (SELECT * FROM tio_versions UNION ALL SELECT * FROM tio_tombs)
)"""


def _iv(name: str, hist: str, key_expr: str, attrs: list[str], extra_order: str = "") -> str:
    live = ", ".join(f"CASE WHEN deleted_flg = 0 THEN {a} END AS {a}" for a in attrs)
    order = "effective_from" + (f", {extra_order}" if extra_order else "")
    return f"""
{name} AS (
  SELECT {key_expr} AS k,
         CASE WHEN row_number() OVER w = 1 THEN NULL ELSE effective_from END AS f,
         lead(effective_from) OVER w AS u, {live}
  FROM {hist} WINDOW w AS (PARTITION BY {key_expr} ORDER BY {order})
)"""


def _in(alias: str, ts: str = "t.trans_date") -> str:
    return f"({alias}.f IS NULL OR {alias}.f <= {ts}) AND ({alias}.u IS NULL OR {ts} < {alias}.u)"


ENRICH = ",".join([
    _iv("card_iv", "card_hist", "rtrim(card_num)", ["account_num"], "card_num"),
    _iv("acct_iv", "acct_hist", "account_num", ["valid_to", "client"]),
    _iv("cl_iv", "cl_hist", "client_id", ["client_id"] + CLIENT_ATTRS),
    _iv("term_iv", "term_hist", "terminal_id", ["terminal_city"]),
]) + f""",
bl_first AS (SELECT passport_num, min(entry_dt) AS e FROM blacklist_drop GROUP BY passport_num),
enriched AS (
  SELECT t.trans_id, t.trans_date, t.card_num, t.amt, t.oper_result, ti.terminal_city,
         ci.account_num, ai.valid_to, ki.client_id, ki.last_name, ki.first_name, ki.patronymic,
         ki.passport_num, ki.passport_valid_to, ki.phone, bl.e AS blacklist_entry_dt
  FROM facts t
  LEFT JOIN term_iv ti ON ti.k = t.terminal AND {_in('ti')}
  LEFT JOIN card_iv ci ON ci.k = t.card_num AND {_in('ci')}
  LEFT JOIN acct_iv ai ON ai.k = ci.account_num AND {_in('ai')}
  LEFT JOIN cl_iv ki ON ki.k = ai.client AND {_in('ki')}
  LEFT JOIN bl_first bl ON bl.passport_num = ki.passport_num
  WHERE t.trans_date IS NOT NULL
),
neigh AS (
  SELECT *, lead(trans_id) OVER w AS next_trans_id, lead(trans_date) OVER w AS next_trans_date,
         lead(terminal_city) OVER w AS next_city,
         lag(trans_date, 1) OVER w AS prev_trans_date, lag(amt, 1) OVER w AS prev_amt,
         lag(oper_result, 1) OVER w AS prev_result, lag(trans_date, 2) OVER w AS prev2_trans_date,
         lag(amt, 2) OVER w AS prev2_amt, lag(oper_result, 2) OVER w AS prev2_result
  FROM enriched WHERE card_num IS NOT NULL
  WINDOW w AS (PARTITION BY card_num ORDER BY trans_date, trans_id)
),
flags AS (
  SELECT *,
    coalesce(terminal_city IS NOT NULL AND next_city IS NOT NULL AND terminal_city <> next_city
             AND next_trans_date < trans_date + INTERVAL 1 HOUR, false) AS f_city,
    coalesce(blacklist_entry_dt <= CAST(trans_date AS DATE), false) AS f_black,
    coalesce(passport_valid_to < CAST(trans_date AS DATE), false) AS f_pass,
    coalesce(valid_to < CAST(trans_date AS DATE), false) AS f_acct,
    coalesce(oper_result = 'SUCCESS' AND prev_result = 'REJECT' AND prev2_result = 'REJECT'
             AND amt < prev_amt AND prev_amt < prev2_amt
             AND trans_date < prev2_trans_date + INTERVAL 20 MINUTE, false) AS f_amount
  FROM neigh
),
labelled AS (
  SELECT *, CASE WHEN f_city THEN 'different cities'
                 WHEN f_black OR f_pass THEN 'invalid passport'
                 WHEN f_acct THEN 'invalid account'
                 WHEN f_amount THEN 'selection amount' END AS event_type
  FROM flags
),
report AS (
  SELECT trans_date AS event_dt, passport_num AS passport,
         CASE WHEN client_id IS NOT NULL THEN coalesce(last_name, '') || ' ' || coalesce(first_name, '')
              || ' ' || coalesce(patronymic, '') END AS fio,
         phone, event_type, (SELECT report_dt FROM params) AS report_dt
  FROM labelled WHERE event_type IS NOT NULL
)"""

BLACKLIST = f"""
bl_rows AS (SELECT DISTINCT passport_num, entry_dt, {file_day()} AS business_date FROM blacklist_drop),
bl_day_max AS (SELECT business_date, max(entry_dt) AS m FROM bl_rows GROUP BY business_date),
bl_loads AS (
  SELECT r.passport_num, r.entry_dt, r.business_date FROM bl_rows r
  WHERE r.entry_dt > coalesce((SELECT max(m) FROM bl_day_max x WHERE x.business_date < r.business_date),
                              DATE '1900-01-01')
)"""

CTES = "WITH " + ",".join([PARAMS, LINES, HISTORIES, TERMINALS, ENRICH, BLACKLIST])

_HIST_SOURCES = [("cards", "card_hist", "card_num"), ("accounts", "acct_hist", "account_num"),
                 ("clients", "cl_hist", "client_id"), ("terminals", "term_hist", "terminal_id")]


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _day_rows(deleted: int) -> str:
    return _union([
        f"SELECT '{s}' AS source, {k} AS key, effective_from FROM {h}, params "
        f"WHERE run_date = the_day AND deleted_flg = {deleted}" for s, h, k in _HIST_SOURCES])


def _after_run(hist: str, key: str, day: str) -> str:
    return (f"(SELECT {key}, effective_from, coalesce(lead(effective_from) OVER "
            f"(PARTITION BY {key} ORDER BY effective_from) - INTERVAL 1 DAY, {OPEN_END_SQL}) AS effective_to "
            f"FROM {hist}, params WHERE run_date <= {day})")


def _versions_to_close() -> str:
    parts = []
    for s, h, k in _HIST_SOURCES:
        before = _after_run(h, k, "the_day - 1")
        after = _after_run(h, k, "the_day")
        parts.append(
            f"SELECT '{s}' AS source, b.{k} AS key, b.effective_from, a.effective_to AS new_effective_to "
            f"FROM {before} b JOIN {after} a ON a.{k} = b.{k} AND a.effective_from = b.effective_from "
            f"WHERE b.effective_to = {OPEN_END_SQL} AND a.effective_to < {OPEN_END_SQL}")
    return _union(parts)


def _integrity() -> str:
    parts = []
    for s, h, k in _HIST_SOURCES:
        base = (f"(SELECT {k} AS key, effective_from, effective_to, deleted_flg, "
                f"lead(deleted_flg) OVER (PARTITION BY {k} ORDER BY effective_from) AS nd, "
                f"lag(deleted_flg) OVER (PARTITION BY {k} ORDER BY effective_from) AS pd FROM {h})")
        parts += [
            f"SELECT '{s}' AS source, key, 'several open versions' AS problem, count(*) AS count "
            f"FROM {base} WHERE effective_to = {OPEN_END_SQL} GROUP BY key HAVING count(*) > 1",
            f"SELECT '{s}', key, 'duplicate start', sum(n) FROM (SELECT key, effective_from, count(*) AS n "
            f"FROM {base} GROUP BY key, effective_from HAVING count(*) > 1) GROUP BY key",
            f"SELECT '{s}', key, 'consecutive tombstones', count(*) FROM {base} "
            f"WHERE deleted_flg = 1 AND (nd = 1 OR pd = 1) GROUP BY key",
            f"SELECT '{s}', key, 'inverted interval', count(*) FROM {base} "
            f"WHERE effective_to < effective_from GROUP BY key",
        ]
    return _union(parts)


def _state_at(prefix: str, key: str, when: str) -> str:
    """Rows of a source log present at instant ``when`` (a SQL expression)."""
    return f"""(SELECT * FROM (
      SELECT i.*, row_number() OVER (PARTITION BY i.{key} ORDER BY i.ct DESC, {{order}}) AS rk
      FROM {prefix}_imgs i WHERE i.ct < {when}) WHERE rk = 1 AND (removed_dt IS NULL OR removed_dt >= {when}))"""


_ORDERS = {
    "card": "i.account DESC NULLS LAST, i.create_dt DESC NULLS LAST, i.update_dt DESC NULLS LAST, "
            "i.removed_dt DESC NULLS LAST",
    "acct": "i.valid_to DESC NULLS LAST, i.client DESC NULLS LAST, i.create_dt DESC NULLS LAST, "
            "i.update_dt DESC NULLS LAST, i.removed_dt DESC NULLS LAST",
    "cl": "i.phone DESC NULLS LAST, " + ", ".join(f"i.{a} DESC NULLS LAST" for a in CLIENT_ATTRS
                                                   if a != "phone")
          + ", i.create_dt DESC NULLS LAST, i.update_dt DESC NULLS LAST, i.removed_dt DESC NULLS LAST",
}


def state_at(prefix: str, key: str, when: str) -> str:
    return _state_at(prefix, key, when).format(order=_ORDERS[prefix])


_END_OF_DAY = "(CAST((SELECT the_day FROM params) + 1 AS TIMESTAMP))"
_END_OF_PREV = "(CAST((SELECT the_day FROM params) AS TIMESTAMP))"


def _extract(prefix: str, key: str, cols: str, source: str) -> str:
    return (f"SELECT {cols} FROM {state_at(prefix, key, _END_OF_DAY)} s "
            f"WHERE (SELECT mark FROM {prefix}_marks WHERE r = (SELECT n_runs FROM params) - 1) IS NULL "
            f"OR s.ct > (SELECT mark FROM {prefix}_marks WHERE r = (SELECT n_runs FROM params) - 1)")


def _live(day_expr: str) -> str:
    return _union([
        f"SELECT 'cards' AS source, card_num AS key FROM {state_at('card', 'card_num', day_expr)}",
        f"SELECT 'accounts', account FROM {state_at('acct', 'account', day_expr)}",
        f"SELECT 'clients', client_id FROM {state_at('cl', 'client_id', day_expr)}",
    ])


_WATERMARKS = """
SELECT c.business_date, s.source, s.last_update_dt FROM (
  SELECT run_date AS business_date, r FROM runs WHERE r >= 1) c,
LATERAL (
  SELECT 'cards' AS source, (SELECT mark FROM card_marks m WHERE m.r = c.r) AS last_update_dt
  UNION ALL SELECT 'accounts', (SELECT mark FROM acct_marks m WHERE m.r = c.r)
  UNION ALL SELECT 'clients', (SELECT mark FROM cl_marks m WHERE m.r = c.r)
  UNION ALL SELECT 'blacklist', coalesce((SELECT CAST(max(entry_dt) AS TIMESTAMP) FROM blacklist_drop
        WHERE CAST(strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%Y%m%d') AS DATE)
              <= c.business_date), TIMESTAMP '1900-01-01 00:00:00')
  UNION ALL SELECT 'transactions', coalesce((SELECT max(trans_date) FROM lines
        WHERE business_date <= c.business_date), TIMESTAMP '1900-01-01 00:00:00')
) s"""

BODIES: dict[str, str] = {
    "read_transaction_files": "SELECT * FROM lines",
    "late_transactions": """
      SELECT trans_id, trans_date, business_date,
             CAST(date_diff('day', CAST(trans_date AS DATE), business_date) AS INTEGER) AS days_late
      FROM facts WHERE trans_date IS NOT NULL AND CAST(trans_date AS DATE) < business_date""",
    "redelivered_transactions": """
      SELECT trans_id, min(file_name) AS first_file, count(DISTINCT file_name) AS files,
             count(*) AS lines
      FROM lines GROUP BY trans_id HAVING count(*) > 1""",
    "transaction_batch_summary": """
      SELECT file_name, business_date, CAST(business_date - 1 AS DATE) AS prev_date,
             count(*) AS lines, count(DISTINCT trans_id) AS distinct_ids,
             count(*) FILTER (WHERE amt IS NULL) AS bad_amount,
             min(trans_date) AS min_trans_date, max(trans_date) AS max_trans_date,
             count(*) FILTER (WHERE CAST(trans_date AS DATE) < business_date) AS late_lines
      FROM lines GROUP BY file_name, business_date""",
    "unknown_card_transactions": """
      SELECT trans_id, card_num, business_date FROM facts
      WHERE card_num IS NOT NULL AND card_num NOT IN (SELECT rtrim(card_num) FROM card_hist)""",
    "unknown_terminal_transactions": """
      SELECT trans_id, terminal, business_date FROM facts
      WHERE terminal IS NOT NULL AND terminal NOT IN (SELECT terminal_id FROM term_hist)""",
    "blacklist_first_entry": """
      SELECT passport_num, min(entry_dt) AS first_entry_dt, count(DISTINCT entry_dt) AS entry_dates,
             min(file_name) AS first_file
      FROM blacklist_drop GROUP BY passport_num""",
    "blacklist_facts": "SELECT passport_num, entry_dt FROM bl_loads",
    "terminal_history_insert_only": "SELECT * EXCLUDE (run_date) FROM term_io_hist",
    "current_client_versions": f"""
      SELECT client_id, coalesce(last_name, '') || ' ' || coalesce(first_name, '') || ' '
             || coalesce(patronymic, '') AS fio, passport_num, passport_valid_to, phone, effective_from
      FROM cl_hist WHERE effective_to = {OPEN_END_SQL} AND deleted_flg = 0""",
    "client_state_as_of": """
      SELECT client_id, passport_num, passport_valid_to, phone, effective_from FROM (
        SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY effective_from DESC) AS rk
        FROM cl_hist WHERE effective_from <= (SELECT state_instant FROM params))
      WHERE rk = 1 AND deleted_flg = 0""",
    "history_integrity_check": _integrity(),
    "versions_added_for_day": _day_rows(0),
    "tombstones_for_day": _day_rows(1),
    "versions_to_close_for_day": _versions_to_close(),
    "extract_card_changes": _extract("card", "card_num", "card_num, account, create_dt, update_dt",
                                     "cards"),
    "extract_account_changes": _extract("acct", "account",
                                        "account, valid_to, client, create_dt, update_dt", "accounts"),
    "extract_client_changes": _extract("cl", "client_id",
                                       "client_id, " + ", ".join(CLIENT_ATTRS) + ", create_dt, update_dt",
                                       "clients"),
    "live_keys_for_day": _live(_END_OF_DAY) + """
      UNION ALL SELECT DISTINCT 'terminals', terminal_id FROM tsnap, params WHERE d = the_day""",
    "vanished_keys_for_day": f"""
      SELECT * FROM ({_live(_END_OF_PREV)}
        UNION ALL SELECT DISTINCT 'terminals', terminal_id FROM tsnap
        WHERE d = (SELECT max(d) FROM tsnap, params WHERE d < the_day)
          AND EXISTS (SELECT 1 FROM tsnap, params WHERE d = the_day))
      EXCEPT
      SELECT * FROM ({_live(_END_OF_DAY)}
        UNION ALL SELECT DISTINCT 'terminals', terminal_id FROM tsnap, params WHERE d = the_day)""",
    "terminal_changes_for_day": """
      SELECT coalesce(c.terminal_id, o.terminal_id) AS terminal_id,
             CASE WHEN o.terminal_id IS NULL THEN 'new' WHEN c.terminal_id IS NULL THEN 'removed'
                  ELSE 'changed' END AS change
      FROM (SELECT * FROM tsnap WHERE d = (SELECT max(d) FROM tsnap)) c
      FULL JOIN (SELECT * FROM tsnap WHERE d = (SELECT max(d) FROM tsnap
                                                WHERE d < (SELECT max(d) FROM tsnap))) o
        ON o.terminal_id = c.terminal_id
      WHERE o.terminal_id IS NULL OR c.terminal_id IS NULL
         OR o.terminal_type IS DISTINCT FROM c.terminal_type
         OR o.terminal_city IS DISTINCT FROM c.terminal_city
         OR o.terminal_address IS DISTINCT FROM c.terminal_address""",
    "enrich_transactions": "SELECT * FROM enriched",
    "card_account_as_of": f"""
      SELECT t.trans_id, t.card_num, ci.account_num FROM facts t
      LEFT JOIN card_iv ci ON ci.k = t.card_num AND {_in('ci')}
      WHERE t.trans_date IS NOT NULL""",
    "card_transaction_neighbours": """
      SELECT trans_id, card_num, next_trans_date, next_city, prev_trans_date, prev_amt, prev_result,
             prev2_trans_date, prev2_amt, prev2_result FROM neigh""",
    "city_change_flags": """
      SELECT trans_id, trans_date, terminal_city, next_trans_id, next_city FROM flags WHERE f_city""",
    "amount_guessing_flags": """
      SELECT trans_id, trans_date, amt, prev_amt, prev2_amt FROM flags WHERE f_amount""",
    "blacklisted_passport_flags": """
      SELECT trans_id, passport_num, blacklist_entry_dt FROM enriched
      WHERE blacklist_entry_dt <= CAST(trans_date AS DATE)""",
    "expired_passport_flags": """
      SELECT trans_id, passport_num, passport_valid_to FROM enriched
      WHERE passport_valid_to < CAST(trans_date AS DATE)""",
    "expired_account_flags": """
      SELECT trans_id, account_num, valid_to FROM enriched WHERE valid_to < CAST(trans_date AS DATE)""",
    "sentinel_expiry_flags": """
      SELECT trans_id, coalesce(passport_valid_to < DATE '5999-12-01', false) AS passport_expired,
             coalesce(valid_to < DATE '5999-12-01', false) AS account_expired
      FROM enriched WHERE passport_valid_to < DATE '5999-12-01' OR valid_to < DATE '5999-12-01'""",
    "classify_transactions": "SELECT trans_id, event_type FROM labelled WHERE event_type IS NOT NULL",
    "fraud_counts_by_day": """
      SELECT CAST(trans_date AS DATE) AS event_date, event_type, count(*) AS events
      FROM labelled WHERE event_type IS NOT NULL GROUP BY 1, 2""",
    "fraud_report": "SELECT * FROM report",
}
BODIES["holder_fraud_summary"] = """
      SELECT passport, count(*) AS events,
             count(*) FILTER (WHERE event_type = 'different cities') AS different_cities,
             count(*) FILTER (WHERE event_type = 'invalid passport') AS invalid_passport,
             count(*) FILTER (WHERE event_type = 'invalid account') AS invalid_account,
             count(*) FILTER (WHERE event_type = 'selection amount') AS selection_amount,
             min(event_dt) AS first_event_dt, max(event_dt) AS last_event_dt
      FROM report GROUP BY passport"""


BODIES["common_point_terminals"] = """
      SELECT u.terminal, count(*) AS cards,
             count(*) FILTER (WHERE EXISTS (
               SELECT 1 FROM flags f WHERE (f.f_city OR f.f_amount)
                 AND f.card_num = u.card_num AND f.trans_date > u.first_use)) AS misused_later,
             misused_later / cards AS share
      FROM (SELECT terminal, card_num, min(trans_date) AS first_use FROM facts
            WHERE trans_date IS NOT NULL AND card_num IS NOT NULL AND terminal IS NOT NULL
            GROUP BY 1, 2) u
      GROUP BY 1"""


def reference_sql(name: str) -> str:
    """The full DuckDB statement of a named query."""
    return CTES + "\n" + BODIES[name]


def names() -> list[str]:
    return sorted(BODIES)
