"""Repairs against a search through all of them. All conversations here are made up for the test."""

import hashlib
import random
import re
from functools import lru_cache

from tonal.llm.conversations import describe_repairs, repair_turns

SOUND = re.compile("(s?(ua)+)?")


def cheapest(turns):
    """The least (cost, audit, repaired lines) over all edits of ``(role, text, fault)`` turns."""

    @lru_cache(None)
    def rest(n, top, inserted):
        found = [(0, "", ())] if n == len(turns) and top in ("", "a") else []
        moves = {"": "su", "s": "u", "u": "a", "a": "u"}[top]
        if inserted < 2:
            for role in set(moves) - {"s"}:
                cost, audit, lines = rest(n, role, inserted + 1)
                found.append((cost + 3, "I" + audit, ({"u": "user", "a": "assistant"}[role] + ":", *lines)))
        if n < len(turns):
            role, text, fault = turns[n]
            cost, audit, lines = rest(n + 1, top, 0)
            found.append((cost + 4, "D" + audit, lines))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault else 0
                for new in moves:
                    if new == role[:1]:
                        cost, audit, lines = rest(n + 1, new, 0)
                        found.append((cost + more, "K" + audit, (f"{role}:{text}", *lines)))
                    elif new != "s":
                        cost, audit, lines = rest(n + 1, new, 0)
                        found.append((cost + 3 + more, "R" + audit, ({"u": "user", "a": "assistant"}[new] + f":{text}", *lines)))
        return min(found, default=(10**9, "", ()))

    return rest(0, "", 0)


def expected(rows):
    rows = sorted((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows)
    seen, turns, faults = set(), [], []
    for _, _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
        faults.append(fault)
    cost, audit, lines = cheapest(tuple(turns))
    numbers = {t for has, t, _, _ in rows if has}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repairs_are_the_cheapest_of_all(spark):
    rng, rows = random.Random(8), {}
    for conv in range(1500):
        roles = ["user", "assistant", "system", "tool", None, ""] if conv % 3 else ["user", "assistant"]
        texts = ["Yes.", "No!", "Why?", "cut off", " \n", "", None, "Well. "]
        rows[conv or None] = [(rng.choice([n, n, n + 2, None]), rng.choice(roles), rng.choice(texts)) for n in range(rng.randrange(1, 9))]
    turns = spark.createDataFrame([(c, *t) for c, ts in rows.items() for t in ts], "conv_id int, turn int, role string, text string")
    found = {r.conv_id: tuple(r)[1:] for r in describe_repairs(repair_turns(turns.selectExpr("*", "1 AS fault"))).collect()}
    assert found == {conv: expected(ts) for conv, ts in rows.items()}


def test_repaired_turns_are_sound_and_whole(spark):
    rows = [("a", 1, "user", "Hi."), ("a", 2, "user", "Anyone?"), ("a", 4, "assistant", "Yes."), ("b", 1, "assistant", "x" * 5_000_000 + "!")]
    turns = repair_turns(spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")).collect()
    a, b = ([r for r in turns if r.conv_id == c] for c in "ab")
    assert [(r.edit, r.role, r.text) for r in a if r.edit != "D"] == [("K", "user", "Hi."), ("I", "assistant", ""), ("K", "user", "Anyone?"), ("K", "assistant", "Yes.")]
    assert [(r.edit, len(r.text)) for r in b] == [("I", 0), ("K", 5_000_001)]
    assert all(SOUND.fullmatch("".join(r.role[0] for r in part if r.edit != "D")) for part in (a, b))


def test_a_long_conversation_and_an_empty_table(spark):
    turns = spark.range(60_000).selectExpr("1 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('No. ', id, '.') AS text")
    found = describe_repairs(repair_turns(turns)).collect()
    assert [(r.cost, r.audit) for r in found] == [(0, "K" * 60_000)]
    assert describe_repairs(repair_turns(turns.limit(0))).collect() == []
