"""Repairs against a search through all edits; the conversations are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from logsift.llm import repair

ROLES = ["user", "assistant", "system", "tool", " "]


def plain_faults(rows):
    """Each turn's first fault, for (role, text) in order."""
    seen, out = set(), []
    for role, text in rows:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else "")
        seen.add((role, text))
    return out


def plain_repair(rows):
    """The cheapest edits by trying them in order of cost and then of their initials, on roles and texts themselves."""
    faults, heap, done = plain_faults(rows), [(0, "", 0, ())], set()
    while heap:
        cost, audit, at, kept = heapq.heappop(heap)
        initials = "".join(role[:1] for role, _ in kept)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, "\n".join(f"{role}:{text}" for role, text in kept)
        if (at, initials[-1:]) in done or not re.fullmatch("(s?(ua)*u?)?", initials):
            continue
        done.add((at, initials[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", at, (*kept, (role, ""))))
        if at < len(rows):
            role, text = rows[at]
            extra = 5 * (faults[at] == "truncated")
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, kept))
            if faults[at] not in ("blank", "duplicate"):
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, (*kept, (role, text))))
                for name in ("user", "assistant"):
                    heapq.heappush(heap, (cost + extra + 1, audit + "R", at + 1, (*kept, (name, text))))


def made_up(conversations, most, seed):
    """Conversations that mostly alternate, with every kind of fault."""
    draw, rows = random.Random(seed), []
    for conv_id in range(conversations):
        for turn in range(draw.randint(1, most)):
            role = ROLES[turn % 2] if draw.random() < 0.8 else draw.choice(ROLES)
            rows.append((conv_id, 2 * turn if draw.random() < 0.1 else 2 * turn + 1, role, draw.choice(["Yes.", "No!", "", " \t", "cut", f"Turn {turn}? ", f"Said {turn}."])))
    return rows


@pytest.mark.parametrize("segment_bits", [1, 10])
def test_repairs_equal_a_plain_search(spark, monkeypatch, segment_bits):
    """With segments of two turns, most conversations span several."""
    monkeypatch.setattr(repair, "SEGMENT_BITS", segment_bits)
    rows = [r for r in made_up(60, 12, 5)] + [(100, None, None, None), (101, None, "user", "One."), (101, 7, "assistant", "Two."), (None, 1, "user", "Lost.")]
    schema = "conv_id bigint, turn bigint, role string, text string"
    log, ids = spark.createDataFrame(rows, schema).repartition(3), spark.createDataFrame([(c,) for c in [*range(60), 100, 101, 200, None]], "conv_id bigint")
    found = {r.conv_id: tuple(r)[1:] for r in repair.repair_conversations(log.selectExpr("*", "1 as cost", "2 as at"), ids).collect()}
    order = {tuple(r): r.said for r in log.selectExpr("*", "sha2(concat_ws(':', length(coalesce(role, ' ')), coalesce(role, ' '), coalesce(text, ' ')), 256) said").collect()}
    assert found.pop(200) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found.keys() == {*range(60), 100, 101}
    said = {key[:4]: value for key, value in order.items()}
    for conv_id, result in found.items():
        own = sorted((r for r in rows if r[0] == conv_id), key=lambda r: (r[1] is not None, r[1] or 0, said[r]))
        turns, talk = [r[1] for r in own if r[1] is not None], [(r[2] or " ", r[3] or (" " if r[3] is None else "")) for r in own]
        faults = plain_faults(talk)
        cost, audit, text = plain_repair(talk)
        gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))
        assert result == (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit,
                          hashlib.sha256(text.encode()).hexdigest()), (talk, text)


def test_long_conversations_take_time_in_proportion():
    turns = [("ua"[i % 3 % 2], repair.SOUND if i % 7 else repair.TRUNCATED) for i in range(40_000)] + [repair.END]
    prices = repair.settle_prices(turns, [0.0] + [float("inf")] * 3)
    audit, _ = repair.trace_edits(turns, prices, repair.START)
    assert len(audit.replace("I", "")) == 40_000 and prices[0][0] > 0


def test_an_empty_log(spark):
    assert repair.repair_conversations(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).count() == 0
