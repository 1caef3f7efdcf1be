"""Conversation repair: least cost and first edits against trying all of them, and odd rows."""

import hashlib
import itertools
import random

from quarry.llm import dialogue_repair as dr

SCHEMA = "conv_id bigint, turn bigint, role string, text string, extra string"


def _sound(roles):
    rest = roles.removeprefix("s")
    return roles == "" or (len(rest) >= 2 and rest == "ua" * (len(rest) // 2))


def _every_repair(codes, budget):
    """(cost, edits, roles) of all edits of the rows that cost no more than ``budget``."""
    if not codes:
        yield 0, "", ""
    if budget >= dr.INSERT:
        for role in "ua":
            for cost, edits, roles in _every_repair(codes, budget - dr.INSERT):
                yield dr.INSERT + cost, "I" + edits, role + roles
    if codes:
        role, cut = codes[0].lower(), dr.TRUNCATED if codes[0].isupper() else 0
        steps = [(dr.DELETE, "D", ""), (cut + dr.REROLE, "R", "u"), (cut + dr.REROLE, "R", "a")]
        if role != "x":
            steps.append((cut, "K", role))
        for price, edit, made in steps:
            if price <= budget:
                for cost, edits, roles in _every_repair(codes[1:], budget - price):
                    yield price + cost, edit + edits, made + roles


def _try_all(codes):
    return min(r for r in _every_repair(codes, dr.DELETE * len(codes)) if _sound(r[2]))


def _told(codes):
    edits = dr.cheapest_edits(codes)
    return "".join("I" * len(b) + e + "I" * len(a) for b, e, _, a in edits)


def test_cheapest_edits_equal_trying_all():
    every = ["".join(c) for n in (1, 2) for c in itertools.product("suaxSUAX", repeat=n)]
    rng = random.Random(2)
    for codes in every + ["".join(rng.choices("suaxSUA", k=3)) for _ in range(60)]:
        assert _told(codes) == _try_all(codes)[1], codes


def test_long_conversations_need_few_stored_vectors():
    """Checkpoints give the same edits as short pieces that meet in a sound place."""
    piece = "suUaauxaua"
    assert _told("ua" * 5000) == "K" * 10_000
    one = _told(piece[1:])
    assert _told(piece[1:] + "ua" * 3000) == one + "K" * 6000


def _by_hand(rows):
    """The contract in plain Python, for rows (turn, role, text) in order."""
    seen, codes, faults = set(), "", []
    for turn, role, text in rows:
        end = text.rstrip(dr.WHITE_SPACE)[-1:]
        fault = ("blank" if not end else "duplicate" if (role, text) in seen
                 else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
        faults.append(fault)
        if fault in (None, "truncated"):
            code = role[:1] if role[:1] in ("s", "u", "a") else "x"
            codes += code.upper() if fault else code
    edits, lines, audit, last = iter(dr.cheapest_edits(codes)), [], "", ""
    full = {"u": "user", "a": "assistant"}
    for (turn, role, text), fault in zip(rows, faults):
        if fault in ("blank", "duplicate"):
            audit += "D"
            continue
        before, edit, new, after = next(edits)
        lines += [f"{full[b]}:" for b in before]
        if edit != "D":
            lines.append(f"{new or role}:{text}")
        audit, last = audit + "I" * len(before) + edit, after or last
    lines += [f"{full[a]}:" for a in last]
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), audit + "I" * len(last), digest), lines


def test_reports_and_repaired_turns(spark):
    # Chat turns made up for the test, with copies, gaps, cut texts and unknown roles.
    rng, convs = random.Random(5), {}
    for conv in range(60):
        rows = [(rng.choice([None, *range(9)]), rng.choice(["system", "user", "assistant", "user", "", "tool"]),
                 rng.choice(["Hello.", "What now?", "cut of", " \n", "", "Done!", "Yes. "]))
                for _ in range(rng.randint(1, 12))]
        convs[conv] = rows + rng.choices(rows, k=2)
    data = [(c, *r, "x") for c, rows in convs.items() for r in rows]
    turns = spark.createDataFrame(data, SCHEMA).repartition(5)
    got = {r["conv_id"]: r for r in dr.repair_report(turns).collect()}
    repaired = {}
    for r in dr.repair(turns).orderBy("conv_id", "place").collect():
        repaired.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    key = lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).hexdigest())
    for conv, rows in convs.items():
        rows = sorted(rows, key=key)
        want, lines = _by_hand(rows)
        r = got[conv]
        assert (r["blank"], r["duplicate"], r["truncated"], r["audit"], r["repaired_sha256"]) == want
        numbers = {t for t, *_ in rows if t is not None}
        assert r["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
        assert r["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)
        assert repaired.get(conv, []) == lines


def test_nulls_empty_tables_and_long_texts(spark):
    long = "Word. " * 300_000
    rows = [(None, None, None, None, None), (None, 1, "user", "Hi.", "x"), (1, 0, "user", long, "x"),
            (1, 1, "assistant", "Fine.", "x")]
    got = {r["conv_id"]: r for r in dr.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[None]["audit"], got[None]["blank"], got[None]["cost"]) == ("DKI", 1, 7)
    assert (got[1]["audit"], got[1]["cost"]) == ("KK", 0)
    want = hashlib.sha256(f"user:{long}\nassistant:Fine.".encode()).hexdigest()
    assert got[1]["repaired_sha256"] == want
    assert dr.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
    assert dr.repair(spark.createDataFrame([], SCHEMA)).count() == 0
