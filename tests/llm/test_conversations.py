"""Conversation repair on small made-up chats."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlake.llm import conversations as chats

# Every turn here is made up for the tests.
TURNS = "conv_id long, turn long, role string, text string"


def brute_force(codes):
    """Least (cost, edits) of a chat over all repairs with up to four inserted turns."""
    best = (99, "")
    for edits in itertools.product("DKR", repeat=len(codes)):
        for spots in itertools.chain(*(itertools.combinations_with_replacement(range(len(codes) + 1), n) for n in range(5))):
            audit, sure, cost = "", "", 0
            for at in range(len(codes) + 1):
                audit, sure = audit + "I" * spots.count(at), sure + "?" * spots.count(at)
                if at < len(codes):
                    role, fault = divmod(int(codes[at]), 4)
                    audit += edits[at]
                    sure += {"D": "", "K": "osua"[role], "R": "?"}[edits[at]]
                    cost += {"D": 3, "K": 0, "R": 2}[edits[at]] + (fault == 1 and edits[at] != "D") + 99 * (fault > 1 and edits[at] != "D")
            if re.fullmatch(r"(s?([u?][a?])+)?", sure):
                best = min(best, (cost + 2 * len(spots), audit))
    return best


def price(codes, notes):
    kept = [n for n in notes if n not in "ua"]
    late = sum(c % 4 == 1 and n != "D" for c, n in zip(codes, kept, strict=True))
    return late + sum({"D": 3, "K": 0}.get(n, 2) for n in notes)


def test_edits_are_the_cheapest_and_first():
    order = random.Random(4)
    cases = [np.array([order.choice([0, 4, 5, 8, 8, 9, 10, 11, 12, 12, 13]) for _ in range(order.randint(0, 5))], int) for _ in range(150)]
    for codes, (notes,) in zip(cases, chats.repair(cases), strict=True):
        audit = notes.translate(str.maketrans("uaUA", "IIRR"))
        assert (price(codes, notes), audit) == brute_force(codes), codes


def test_long_chats_are_repaired_in_pieces(monkeypatch):
    order = random.Random(5)
    cases = [np.array(order.choices(range(16), k=n)) for n in (7, 8, 9, 16, 17, 100, 257)]
    whole = ["".join(x) for x in chats.repair(cases)]
    monkeypatch.setattr(chats, "PIECE_BITS", 3)
    pieces = chats.repair(cases)
    assert ["".join(x) for x in pieces] == whole and len(pieces[-1]) == 33


@pytest.mark.parametrize("bits", [1, 12])
def test_repaired_turns(spark, monkeypatch, bits):
    monkeypatch.setattr(chats, "PIECE_BITS", bits)
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi there."), (1, 2, "user", "Hi there."), (1, 4, "user", "Fine!"), (1, 5, "user", "And you?")]
    rows += [(2, None, None, None), (2, None, "user", " \t"), (3, 7, "assistant", "x" * 100_000 + "."), (3, 7, "assistant", "x" * 100_000 + "."), (None, 1, "user", "cut"), (None, 2, "assistant", "Yes.")]
    turns = spark.createDataFrame(rows, TURNS).withColumns({"seat": F.lit("x"), "pieces": F.lit(1)})
    found = {}
    for r in chats.repair_conversations(turns).orderBy("conv_id", "seat", "step").collect():
        found.setdefault(r.conv_id, []).append((r.edit, r.turn, r.role, r.text[:9]))
    assert found[1] == [
        ("K", 0, "system", "Be kind."),
        ("K", 1, "user", "Hi there."),
        ("I", None, "assistant", ""),
        ("K", 4, "user", "Fine!"),
        ("R", 5, "assistant", "And you?"),
    ]
    assert found[3] == [("I", None, "user", ""), ("K", 7, "assistant", "x" * 9)] and 2 not in found
    report = {r.conv_id: r for r in chats.conversation_report(turns).collect()}
    assert len(report) == 4
    r = report[1]
    assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == (1, 0, 1, 0, 3, 7, "KKDIKR")
    lines = "system:Be kind.\nuser:Hi there.\nassistant:\nuser:Fine!\nassistant:And you?"
    assert r.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()
    assert (report[2].gaps, report[2].blank, report[2].audit) == (0, 2, "DD")
    assert report[2].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert (report[3].duplicate, report[3].audit) == (1, "IKD") and (report[None].truncated, report[None].cost) == (1, 1)
    assert chats.conversation_report(turns.limit(0)).count() == 0 == chats.repair_conversations(turns.limit(0)).count()
