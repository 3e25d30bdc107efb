"""Conversation repair against exhaustive search. All conversations are made up for the tests."""

import hashlib
import heapq
import itertools
import random

import pytest

from tidepool.llm import dialogue

ROLES = ["system", "user", "assistant", "tool", ""]


def follows(state, initial):
    return {"": "su", "s": "u", "u": "a", "a": "u"}[state].find(initial) >= 0 if initial else False


def plain_repair(rows):
    """Dijkstra over (row, last initial) with whole audits as part of the cost; rows are (role, text, fault)."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, state, out = heapq.heappop(heap)
        if i == len(rows) and state in ("", "a"):
            return cost, audit, list(out)
        if (i, state) in done:
            continue
        done.add((i, state))
        for role in ("user", "assistant"):
            if follows(state, role[0]):
                heapq.heappush(heap, (cost + 3, audit + "I", i, role[0], (*out, (role, ""))))
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, state, out))
            if fault in ("blank", "duplicate"):
                continue
            cost += 3 * (fault == "truncated")
            if follows(state, role[:1]):
                heapq.heappush(heap, (cost, audit + "K", i + 1, role[0], (*out, (role, text))))
            for other in ("user", "assistant"):
                if follows(state, other[0]):
                    heapq.heappush(heap, (cost + 3, audit + "R", i + 1, other[0], (*out, (other, text))))


def plain_report(turns):
    """Expected report and messages of one conversation's (turn, role, text) rows."""
    ordered = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in turns))
    seen, rows = set(), []
    for _, _, role, text in ordered:
        marks = text.strip(" \t\n\v\f\r")
        fault = "blank" if not marks else "duplicate" if (role, text) in seen else "truncated" if marks[-1] not in ".!?" else None
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    cost, audit, out = plain_repair(rows)
    faults = [sum(f == kind for _, _, f in rows) for kind in ("blank", "duplicate", "truncated")]
    return (gaps, *faults, illegal, cost, audit), out


@pytest.mark.parametrize("cut", [1, 3, 50])
def test_paths_equal_exhaustive_search(cut):
    """Also when the rows are cut into segments, as long conversations are."""
    letters = dialogue._SOUND + dialogue._TRUNCATED + dialogue._DOOMED
    roles = dict(zip(letters, ["system", "user", "assistant", "other"] * 3))
    faults = dict(zip(letters, [None] * 4 + ["truncated"] * 4 + ["blank"] * 4))
    rng = random.Random(cut)
    for _ in range(1500):
        rows = "".join(rng.choices(letters, [6, 9, 9, 1, 1, 3, 3, 1, 1, 1, 1, 1], k=rng.randint(1, 14)))
        parts = [rows[i : i + cut] for i in range(0, len(rows), cut)]
        cost, states = dialogue.route([dialogue.segment_costs(p) for p in parts])
        audit = "".join(e for p, a, b in zip(parts, states, states[1:]) for e in dialogue.row_edits(p, a, b))
        audit += dialogue._CLOSING[states[-1]]
        assert (cost, audit) == plain_repair([(roles[r], "", faults[r]) for r in rows])[:2], rows


@pytest.mark.parametrize("segment_rows", [2, 1 << 16])
def test_repair_equals_plain_version(spark, segment_rows):
    rng = random.Random(9)
    texts = ["Hi.", "Hi", " \t", "", "Why? ", "So!\n", "é", None, "A.", "B?", "C."]
    rows = []
    for conv in [*range(60), None]:
        rows += [
            (conv, rng.choice([None, *range(12)]), rng.choice([*ROLES, "user", "assistant", None]), rng.choice(texts), "x")
            for _ in range(rng.randint(1, 14))
        ]
    rows += [(1, 3, "user", "Hi.", "x")] * 5 + [(99, t, ["user", "assistant"][t % 2], f"{t}.", "x") for t in range(40)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, letters string")
    repaired = dialogue.repair_conversations(turns, segment_rows)
    got = {r["conv_id"]: tuple(r)[1:] for r in repaired.report.collect()}
    sha = {r["conv_id"]: r["sha256"] for r in dialogue.transcript_digests(repaired.messages).collect()}
    kept = {}
    for m in sorted(repaired.messages.collect(), key=lambda m: (m["at"], m["pos"])):
        kept.setdefault(m["conv_id"], []).append((m["role"], m["text"]))
    for conv in {r[0] for r in rows}:
        report, messages = plain_report([r[1:4] for r in rows if r[0] == conv])
        assert got.pop(conv) == report
        assert kept.pop(conv, []) == messages
        joined = "\n".join(f"{role}:{text}" for role, text in messages)
        assert sha.pop(conv, None) == (hashlib.sha256(joined.encode()).hexdigest() if messages else None)
    assert not got and not kept and not sha


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    repaired = dialogue.repair_conversations(none)
    assert repaired.report.count() == 0
    assert dialogue.transcript_digests(repaired.messages).count() == 0
