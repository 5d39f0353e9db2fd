"""Repair of chat transcripts by the cheapest edits.

A sound conversation is an optional system turn, then user and assistant turns
in alternation, ending with the assistant. Turns can be kept, given the other
role or deleted, and empty ones inserted; each edit has a price, and empty and
repeated turns always go. Prices are added up from the end of a conversation
(dynamic programming over turns and what the last kept role was), which leaves
a graph of the edits that belong to some cheapest repair. Its places are then
ranked by what follows them, for 1, 2, 4, 8 and more edits at a time, and the
ranks pick one repair: of equally cheap ones the first in alphabetical order.

Turns are ordered by a range sort and handled in pieces, so that one very long
conversation is spread over tasks. Only a byte a turn is gathered per
conversation, as much as its list of edits takes.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.sources.storage import staged

#: Turns of a conversation that are repaired at a time, as a power of two; the costs of what follows are carried over.
PIECE_BITS = 12
BLANKS = " \t\n\x0b\f\r"
# A turn's code: four times its role (other, system, user, assistant) plus its fault (none, cut off, blank, repeated).
ROLES, CUT_OFF, BLANK, REPEATED = "sua", 1, 2, 3
END, BEYOND = 16, 17
#: Edits in alphabetical order, after the free step over a conversation's end.
FREE, DELETE, INSERT, KEEP, REROLE = range(5)
PRICES = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
NEVER = 1 << 30
#: What may follow nothing, a system, a user and an assistant turn: a user turn, but for the third.
NEXT = np.array([2, 2, 3, 2])
#: An edit as it is noted: deleted, kept, and by the new role inserted (lower case) or renamed.
NOTES = np.array([list("...."), list("DDDD"), list("..ua"), list("KKKK"), list("..UA")])


def _arcs() -> tuple[np.ndarray, np.ndarray]:
    """Price and next state of every edit, by code, edit and state."""
    prices, states = np.full((18, 5, 4), NEVER), np.zeros((18, 5, 4), int)
    states[:] = np.where(np.isin(range(5), (INSERT, REROLE))[:, None], NEXT, range(4))
    for code in range(16):
        role, fault = divmod(code, 4)
        prices[code, DELETE] = PRICES[DELETE]
        if fault < BLANK:
            late = int(fault == CUT_OFF)
            prices[code, REROLE] = PRICES[REROLE] + late
            for state in range(4):
                if role == NEXT[state] or (role == 1 and state == 0):
                    prices[code, KEEP, state], states[code, KEEP, state] = PRICES[KEEP] + late, role
    prices[:17, INSERT] = PRICES[INSERT]
    prices[END, FREE, [0, 3]] = prices[BEYOND, FREE] = 0
    return prices, states


PRICE, STATE = _arcs()


def costs(codes: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Least price from every turn and state to the end, for rows of equally
    many ``codes``; ``after`` holds the prices behind the last one."""
    found = np.empty((codes.shape[1] + 1, len(codes), 4), np.int64)
    found[-1] = after
    onward = [FREE, DELETE, KEEP, REROLE]
    for at in range(codes.shape[1] - 1, -1, -1):
        code, behind = codes[:, at], found[at + 1]
        reached = np.take_along_axis(behind[:, None, :], STATE[code][:, onward], axis=2)
        here = (PRICE[code][:, onward] + reached).min(axis=1)
        for state in (2, 3, 0, 1):  # an inserted turn leads to the state of a user or an assistant turn
            other = here[:, NEXT[state]] + np.where(code == BEYOND, NEVER, PRICES[INSERT])
            here[:, state] = np.minimum(here[:, state], other)
        found[at] = here
    return found


def least_edits(codes: np.ndarray, after: np.ndarray, start: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Notes of the cheapest edits of every row of codes, the alphabetically
    first if several cost the same, and the states in which they end."""
    price = costs(codes, after)
    width, rows = codes.shape[1], len(codes)
    # A place is a turn and a state; those behind the last turn lead nowhere.
    code = np.vstack([codes.T, np.full((1, rows), BEYOND)])
    turn = np.arange(width + 1)[:, None, None, None]
    row = np.arange(rows)[None, :, None, None]
    edit = np.arange(5)[None, None, :, None]
    onward = np.where(edit == INSERT, turn, np.minimum(turn + 1, width))
    target = (onward * rows + row) * 4 + STATE[code]
    flat = price.ravel()
    optimal = PRICE[code] + flat[target] == price[:, :, None, :]
    first = optimal.argmax(axis=2)[:, :, None, :]
    rank = first.ravel().astype(np.int64)
    jump = np.take_along_axis(target, first, axis=2).ravel()
    pointers = [jump]
    while (jump[jump] != jump).any():  # ranks by the next 2, 4, 8 ... edits
        _, rank = np.unique(rank * (int(rank.max()) + 1) + rank[jump], return_inverse=True)
        jump = jump[jump]
        pointers.append(jump)
    ranked = np.where(optimal, edit * (int(rank.max()) + 1) + rank[target], np.iinfo(np.int64).max)
    chosen = ranked.argmin(axis=2).ravel()
    path = (np.arange(rows) * 4 + start)[:, None]
    for pointer in pointers:  # the first 1, 2, 4, 8 ... places lead to as many more
        path = np.hstack([path, pointer[path]])
    notes = NOTES[chosen[path], STATE[code[path // (4 * rows), path // 4 % rows], chosen[path], path % 4]]
    return ["".join(x).replace(".", "") for x in notes], path[:, -1] % 4


def repair(conversations: list[np.ndarray]) -> list[list[str]]:
    """Notes of the edits of each conversation (its turns' codes), by piece."""
    size = 1 << PIECE_BITS
    found: list[list[str]] = [[] for _ in conversations]
    alike = defaultdict(list)
    for number, codes in enumerate(conversations):
        if len(codes) <= size:
            alike[max(4, 1 << (len(codes)).bit_length())].append(number)
            continue
        pieces = [codes[at : at + size] for at in range(0, len(codes), size)]
        pieces[-1] = np.append(pieces[-1], END)
        after = [np.zeros((1, 4), np.int64)]
        for piece in pieces[:0:-1]:
            after.append(costs(piece[None], after[-1])[0])
        state = np.zeros(1, int)
        for piece, behind in zip(pieces, reversed(after), strict=True):
            (notes,), state = least_edits(piece[None], behind, state)
            found[number].append(notes)
    for width, numbers in alike.items():
        at_once = max(1, (1 << 15) // width)
        for part in (numbers[i : i + at_once] for i in range(0, len(numbers), at_once)):
            codes = np.full((len(part), width + 1), BEYOND)
            for i, number in enumerate(part):
                codes[i, : len(conversations[number])] = conversations[number]
                codes[i, len(conversations[number])] = END
            notes, _ = least_edits(codes, np.zeros((len(part), 4), np.int64), np.zeros(len(part), int))
            for number, text in zip(part, notes, strict=True):
                found[number] = [text]
    return found


def _ordered(turns: DataFrame) -> DataFrame:
    """Every turn with its ``seat``, a number that grows along each
    conversation without gaps but between pieces."""
    keys = ["conv_id", "turn", "role", "text"]
    # Equal rows are counted first, so that a group of copies can be dealt over tasks too.
    counted = turns.select(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    rows = counted.select(*keys, F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    return staged(rows.orderBy(*keys, "copy").select(*keys, F.monotonically_increasing_id().alias("seat")), "ordered_turns")


def _codes(ordered: DataFrame) -> DataFrame:
    """``conv_id, pieces``: the codes of each conversation's turns, a letter
    each, by the seat at which a piece begins."""
    first = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("seat").alias("seat"))
    marked = ordered.join(first.select("seat", F.lit(True).alias("new")), "seat", "left")
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    ended = F.right(text, F.lit(1)).isin(*".!?")
    fault = F.when(text == "", BLANK).when(F.col("new").isNull(), REPEATED).when(~ended, CUT_OFF).otherwise(0)
    role = F.when(F.col("role") != "", F.instr(F.lit(ROLES), F.left("role", F.lit(1)))).otherwise(0)
    letters = marked.select("conv_id", "seat", F.char(65 + role * 4 + fault).alias("code"))
    pieces = letters.groupBy("conv_id", F.shiftright("seat", PIECE_BITS)).agg(
        F.min("seat").alias("seat"), F.array_join(F.sort_array(F.collect_list(F.struct("seat", "code")))["code"], "").alias("codes")
    )
    return pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("seat", "codes"))).alias("pieces"))


PIECE = pa.struct([("seat", pa.int64()), ("notes", pa.string())])
EDITS = {"blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(), "illegal": pa.int64(), "cost": pa.int64()}
EDITS |= {"audit": pa.string(), "pieces": pa.list_(PIECE)}


def _described(pieces: list[dict], codes: np.ndarray, notes: str) -> dict:
    """What is wrong with a conversation, and its edits, also by piece."""
    role, fault = np.divmod(codes, 4)
    edits = np.frombuffer(notes.encode(), np.uint8)
    inserted = np.isin(edits, [*b"ua"])
    left = edits[~inserted] != ord("D")
    renamed = np.isin(edits, [*b"UA"]).sum()
    cost = PRICES[INSERT] * inserted.sum() + PRICES[DELETE] * (~left).sum() + PRICES[REROLE] * renamed + (fault[left] == CUT_OFF).sum()
    sound = np.isin(role[:-1] * 4 + role[1:], [1 * 4 + 2, 2 * 4 + 3, 3 * 4 + 2])
    # A piece takes the edits up to that of its last turn; what follows the last turn of all goes with it.
    ends = np.searchsorted(np.cumsum(~inserted), np.cumsum([len(p["codes"]) for p in pieces]))[:-1] + 1
    bounds = [0, *ends.tolist(), len(notes)]
    return {
        "blank": (fault == BLANK).sum(),
        "duplicate": (fault == REPEATED).sum(),
        "truncated": (fault == CUT_OFF).sum(),
        "illegal": (~sound).sum(),
        "cost": cost,
        "audit": notes.translate(str.maketrans("uaUA", "IIRR")),
        "pieces": [{"seat": p["seat"], "notes": notes[a:b]} for p, a, b in zip(pieces, bounds, bounds[1:], strict=False)],
    }


def _edits(ordered: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = batch.column(1).to_pylist()
            codes = [np.frombuffer("".join(p["codes"] for p in own).encode(), np.uint8).astype(int) - 65 for own in pieces]
            rows = [_described(*x) for x in zip(pieces, codes, map("".join, repair(codes)), strict=True)]
            columns = [pa.array([r[name] for r in rows], kind) for name, kind in EDITS.items()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["conv_id", *EDITS])

    counts = ", ".join(f"{name} bigint" for name, kind in EDITS.items() if kind == pa.int64())
    schema = f"conv_id bigint, {counts}, audit string, pieces array<struct<seat: bigint, notes: string>>"
    return staged(_codes(ordered).mapInArrow(run, schema), "conversation_edits")


def _repaired(ordered: DataFrame, edits: DataFrame) -> DataFrame:
    pieces = edits.select(F.inline("pieces"))
    steps = pieces.select("seat", F.posexplode(F.regexp_extract_all("notes", F.lit("[ua]*[DKUA](?:[ua]+$)?"), F.lit(0))).alias("at", "notes"))
    steps = steps.select((F.col("seat") + F.col("at")).alias("seat"), "notes")
    each = ordered.join(steps, "seat").select("*", F.posexplode(F.split("notes", "")).alias("step", "note")).where("note <> 'D'")
    role = F.when(F.lower("note") == "u", "user").when(F.lower("note") == "a", "assistant").otherwise(F.col("role"))
    text = F.when(F.col("note").isin("u", "a"), "").otherwise(F.col("text"))
    edit = F.translate("note", "uaUA", "IIRR")
    return each.select("conv_id", "seat", "step", F.when(edit != "I", F.col("turn")).alias("turn"), edit.alias("edit"), role.alias("role"), text.alias("text"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of ``turns`` (conv_id, turn, role, text) after the cheapest repair.

    Returns ``conv_id, seat, step, turn, edit, role, text``; ``seat`` and
    ``step`` order a conversation. ``edit`` is K (kept), R (other role) or I
    (inserted, with an empty text and no turn number). Roles count by their
    first letter: s, u, a. Turns with equal numbers are ordered by role and
    text, those without a number come first; a null text is blank, a null role
    none of the three. Conversations of which nothing is left have no rows.
    """
    ordered = _ordered(turns)
    return _repaired(ordered, _edits(ordered))


def _digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, read as a stream: a
    digest needs its lines in order, but never more than one at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, digest, last = [], None, None
        for batch in batches:
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if digest is None or conv_id != last:
                    if digest:
                        done.append((last, digest.hexdigest()))
                    digest, last = hashlib.sha256(line.as_py()), conv_id
                else:
                    digest.update(b"\n" + line.as_py())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], k) for i, k in enumerate((pa.int64(), pa.string()))], ["conv_id", "digest"])
            done = []
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "digest"])

    line = F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit(""))).cast("binary").alias("line")
    lines = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "seat", "step")
    return lines.select("conv_id", line).mapInArrow(run, "conv_id bigint, digest string")


def conversation_report(turns: DataFrame) -> DataFrame:
    """A row per conversation of ``turns``: what is wrong with it and its repair.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` turns by their first fault; ``illegal`` neighbours other than
    system-user, user-assistant and assistant-user. ``cost`` is that of the
    repair, ``audit`` its edits in order (K, R, D, I) and ``repaired_sha256``
    the digest of the repaired ``role:text`` lines. See ``repair_conversations``.
    """
    ordered = _ordered(turns)
    edits = _edits(ordered)
    numbers = turns.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id")
    gaps = numbers.agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    same = lambda other: F.col("conv_id").eqNullSafe(F.col(other))
    digests = _digests(_repaired(ordered, edits)).withColumnRenamed("conv_id", "digested")
    return (
        edits.join(gaps.withColumnRenamed("conv_id", "numbered"), same("numbered"))
        .join(digests, same("digested"), "left")
        .select(
            "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
            F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    )
