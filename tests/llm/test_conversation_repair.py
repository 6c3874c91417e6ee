"""Repairs compared with a search over all edits, on chat turns made up for the test."""

import hashlib
import heapq
import random

from panelwright.llm.conversation_repair import FAULTS, Grammar, Walk, conversation_hashes, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string, at string"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Least cost, edits and repaired turns of (role, text, fault) rows, trying edits in order of cost."""
    waiting, best = [(0, "", 0, "", ())], {}
    while waiting:
        cost, edits, i, last, out = heapq.heappop(waiting)
        if i == len(turns) and last in ("", "a"):
            return cost, edits, out
        if cost > best.setdefault((i, last), cost):
            continue
        def go(price, edit, step, turn=None):
            heapq.heappush(waiting, (cost + price, edits + edit, i + step, turn[0][0] if turn else last, out + (turn,) * bool(turn)))
        free = [r for r in ("user", "assistant") if r[0] in NEXT[last]]
        for role in free:
            go(5, "I", 0, (role, ""))
        if i < len(turns):
            role, text, fault = turns[i]
            go(2, "D", 1)
            if fault in ("none", "truncated"):
                more = 5 * (fault == "truncated")
                if role and role[0] in NEXT[last]:
                    go(more, "K", 1, (role, text))
                for other in free:
                    go(more + 1, "R", 1, (other, text))


def faults_of(turns):
    seen, out = set(), []
    for role, text in turns:
        shown = (text or "").strip(" \t\n\x0b\x0c\r")
        fault = ("blank" if not shown else "duplicate" if (role, text) in seen
                 else "none" if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def test_repair_matches_search(spark):
    rng = random.Random(5)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", "", None], ["Yes.", "No!", "so", "", " \n", None, "A b?", "c. "]
    rows = [(c if c else None, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts), "x", "y")
            for c in range(120) for _ in range(rng.randint(1, 9))]
    rows += [(500, 1, "user", "Hi.", "", "")] * 30
    report, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    report = {r.conv_id: r for r in report.collect()}
    kept, hashes = {}, {r.conv_id: r.sha256 for r in conversation_hashes(repaired).collect()}
    for r in repaired.orderBy("conv_id", "position").collect():
        kept.setdefault(r.conv_id, []).append((r.role, r.text))
    first = lambda v: (v is not None, v or "")
    for conversation in {r[0] for r in rows}:
        mine = sorted((r[1:4] for r in rows if r[0] == conversation), key=lambda r: ((r[0] is not None, r[0] or 0), first(r[1]), first(r[2])))
        turns = faults_of([r[1:] for r in mine])
        cost, edits, out = cheapest(turns)
        got = report[conversation]
        assert (got.cost, got.audit, kept.get(conversation, [])) == (cost, edits, list(out))
        assert [got[f] for f in FAULTS[1:]] == [sum(t[2] == f for t in turns) for f in FAULTS[1:]]
        initials = [(t[0] or "x")[:1] for t in turns]
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = [r[0] for r in mine if r[0] is not None]
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        text = "\n".join(f"{r}:{t}" for r, t in out)
        assert hashes.get(conversation) == (hashlib.sha256(text.encode()).hexdigest() if out else None)


def test_empty_table(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == conversation_hashes(repaired).count() == 0


def test_rules_and_blocks_do_not_change_the_result():
    rng = random.Random(8)
    turns = "".join(rng.choices("EEIIIEFKLABMO", k=300))
    plain = Walk(Grammar())
    plain.add(turns)
    grammar = Grammar()
    for pair in ("EI", "IE", "II", "LA", chr(0x4E00) * 2, "E" + chr(0x4E00)):
        grammar.add(pair)
    cut = Walk(grammar)
    for at in range(0, 300, 70):
        cut.add(turns[at:at + 70])
    cost, edits = cut.finish()
    assert (cost, "".join(edits), +cut.faults) == (plain.finish()[0], plain.finish()[1][0], +plain.faults)
    assert len(grammar.shortened(turns)) < len(turns)
