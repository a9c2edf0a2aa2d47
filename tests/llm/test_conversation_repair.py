"""Conversation repair against a search over all edits."""

import hashlib
import heapq
import random
import re

from cardledger.llm import conversation_repair

SPACE = " \t\n\x0b\x0c\r"
SOUND, BEGUN = re.compile(r"(s?(ua)+)?\Z"), re.compile(r"(s?(ua)*u?)\Z")


def plain_report(turns):
    """Faults and cheapest repair of one conversation, by trying edits in order of cost and letters."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda v: (v[0] is not None, v[0] or 0, v[1], v[2]))
    seen, faults = set(), []
    for _, role, text in turns:
        end = text.strip(SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, lines = heapq.heappop(heap)
        if i == len(turns) and SOUND.match(roles):
            break
        if (i, roles[-1:]) in done:
            continue
        done.add((i, roles[-1:]))
        edits = [(5, "I", 0, role, "") for role in ("user", "assistant")]
        if i < len(turns):
            _, role, text = turns[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, roles, lines))
            if faults[i] not in ("blank", "duplicate"):
                price = 5 * (faults[i] == "truncated")
                edits += [(price, "K", 1, role, text), *((price + 1, "R", 1, new, text) for new in ("user", "assistant"))]
        for price, letter, step, role, text in edits:
            if BEGUN.match(roles + (role[:1] or "?")):
                heapq.heappush(heap, (cost + price, audit + letter, i + step, roles + role[:1], (*lines, f"{role}:{text}")))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_are_the_cheapest(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK_BITS", 2)  # long conversations take many blocks
    pick = random.Random(5)
    # made-up chat turns with every fault, roles of other kinds, nulls and repeated rows
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?\n", "cut sho", "Ä.", " \t", "", None]
    rows = [(c, pick.choice([None, *range(n)]), pick.choice(roles), pick.choice(texts) if pick.random() < 0.4 else f"Text {pick.random()}.")
            for c, n in enumerate([1, 2, 3, 4, 5, 6, 7, 8] * 12 + [90]) for _ in range(n)]
    rows.append((500, 0, "user", "long " * 100_000 + "."))
    table = spark.createDataFrame([(*r, "clash") for r in [*rows, (None, 1, "user", "Lost.")]],
                                  "conv_id long, turn long, role string, text string, at string")
    report = conversation_repair.repair_report(table)
    found = {r["id"]: tuple(r)[1:] for r in report.collect()}
    conversations = {}
    for conv, *turn in rows:
        conversations.setdefault(conv, []).append(turn)
    assert found == {c: plain_report(t) for c, t in conversations.items()}
    assert conversation_repair.repair_report(table.limit(0)).count() == 0
