"""The chunked per-card window equals one plain window per card, for any chunking."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from cardledger.operators.sequence import plain_neighbours, sequence_neighbours

LEAD = {"v": "next_v", "t": "next_t"}
LAG = {"v": "v"}
T0 = dt.datetime(2025, 3, 1)


def _rows(seed: int, n: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # A hot card holds about half of the rows; times collide on purpose.
        card = "hot" if rnd.random() < 0.5 else f"c{rnd.randrange(5)}"
        t = T0 + dt.timedelta(seconds=rnd.randrange(0, 6 * 3600, 7))
        rows.append((card, t, f"{rnd.randrange(20):03d}-{i}", rnd.randrange(1000)))
    return rows


def _collect(df):
    return sorted(tuple(r) for r in df.select("id", "next_v", "next_t", "prev_v", "prev2_v").collect())


@settings(max_examples=6, deadline=None)
@given(seed=st.integers(0, 10_000), chunk=st.sampled_from([1, 30, 600, 3600, 86400]))
def test_chunked_equals_plain(spark, seed, chunk):
    df = spark.createDataFrame(_rows(seed, 300), "card string, t timestamp_ntz, id string, v int")
    want = _collect(plain_neighbours(df, "card", "t", "id", LEAD, LAG))
    got = _collect(sequence_neighbours(df, "card", "t", "id", LEAD, LAG, chunk))
    assert got == want
