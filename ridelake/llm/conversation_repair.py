"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation starts with at most one system turn, after which user and
assistant alternate and the assistant has the last word. Turns can be kept,
given the other role, deleted, or inserted; blank and repeated turns must go.
The edits of a conversation are paths through a lattice of turns and of the
role written last. Two searches, from the start and from the end, meet in it
and finish every crossing of the least cost; the alphabetically first list of
edits among those is taken.

``plan_repairs`` reads no texts but their digests. ``apply_repairs`` writes the
repaired turns, streaming each conversation in order.
"""

from __future__ import annotations

import hashlib
import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
UNFINISHED = 3  # added for each truncated turn that is not deleted

ROLES = {"u": "user", "a": "assistant"}
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}  # by the initial of the role written last, the next one
ENDS = ("", "a")  # what may be written last
DETOUR = 7  # the most it costs to go on from one place in DUE as from another

BLOCK_TURNS = 64  # turns searched at once; longer conversations are solved block by block
BATCH = 4096

_BLANKS = r"[\x20\x09-\x0D]"
PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
TURNS = "conv_id long, place long, edit string, role string, text string"


def _lattice(turns: tuple[tuple[str, str], ...]) -> tuple[dict, dict]:
    """Steps ``(cost, edit, node)`` out of and into each node ``(turns done, role written last)``."""
    after, before = defaultdict(list), defaultdict(list)
    for place in range(len(turns) + 1):
        for last, due in DUE.items():
            steps = [(COSTS[INSERT], INSERT, (place, due))]
            if place < len(turns):
                initial, fault = turns[place]
                steps.append((COSTS[DELETE], DELETE, (place + 1, last)))
                if fault in ("", "truncated"):
                    more = UNFINISHED if fault else 0
                    steps.append((COSTS[REROLE] + more, REROLE, (place + 1, due)))
                    if initial == due or (initial == "s" and not last):
                        steps.append((COSTS[KEEP] + more, KEEP, (place + 1, initial)))
            for cost, edit, node in steps:
                after[place, last].append((cost, edit, node))
                before[node].append((cost, edit, (place, last)))
    return after, before


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: tuple[tuple[str, str], ...], start: str, ends: tuple[str, ...]) -> tuple[int, str] | None:
    """The least cost of editing ``turns`` and its first list of edits, from role ``start`` to one of ``ends``.

    Each turn is the initial of its role and its fault. None if no edits do it.
    Steps without cost only ever lead to the next turn, so among equal costs
    the search from the start takes earlier turns first and the other one
    later turns; a node's edits are then final when its turn comes.
    """
    steps = _lattice(turns)
    found = [{(0, start): (0, "")}, {(len(turns), end): (0, "") for end in ends}]
    heaps = [[(cost, -place if side else place, last) for (place, last), (cost, _) in found[side].items()] for side in (0, 1)]
    settled: list[set] = [set(), set()]
    best = None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best[0]):
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, place, last = heapq.heappop(heaps[side])
        node = (abs(place), last)
        if node in settled[side]:
            continue
        settled[side].add(node)
        for more, edit, other in steps[side][node]:
            edits = found[side][node][1]
            reached = (cost + more, edit + edits if side else edits + edit)
            if other in settled[1 - side]:
                rest = found[1 - side][other]
                crossing = (reached[0] + rest[0], rest[1] + reached[1] if side else reached[1] + rest[1])
                best = min(best or crossing, crossing)
            if other not in settled[side] and reached < found[side].get(other, (reached[0] + 1,)):
                found[side][other] = reached
                heapq.heappush(heaps[side], (reached[0], -other[0] if side else other[0], other[1]))
    return best


def _advanced(paths: dict[str, tuple[int, str]], turns: tuple, ends: tuple[str, ...]) -> tuple[int, str] | None:
    """The cheapest of ``paths`` (by the role written last), continued over ``turns``."""
    longer = []
    for last, (cost, edits) in paths.items():
        if more := cheapest_edits(turns, last, ends):
            longer.append((cost + more[0], edits + more[1]))
    return min(longer, default=None)


def cheapest_repair(turns: Iterable[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits for a conversation of any length.

    Between blocks, the cheapest way to each role written last is carried on,
    and what all of these begin with is settled.
    """
    paths, settled, block = {"": (0, "")}, [], []
    for turn in turns:
        if len(block) == BLOCK_TURNS:
            ways = {last: _advanced(paths, tuple(block), (last,)) for last in DUE}
            least = min(way[0] for way in ways.values() if way)
            ways = {last: way for last, way in ways.items() if way and way[0] <= least + DETOUR}
            settled.append(commonprefix([edits for _, edits in ways.values()]))
            paths = {last: (cost, edits[len(settled[-1]) :]) for last, (cost, edits) in ways.items()}
            block = []
        block.append(turn)
    cost, edits = _advanced(paths, tuple(block), ENDS)
    return cost, "".join(settled) + edits


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batched(rows: Iterable[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 1 + len(row[-1] or "") // 256
        if size >= BATCH:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held, strict=True), types, strict=True)], names)


def _typed(schema: str) -> tuple[list[str], list[pa.DataType]]:
    fields = [field.split() for field in schema.split(", ")]
    return [name for name, _ in fields], [pa.int64() if kind == "long" else pa.string() for _, kind in fields]


def _plan(conv_id: int, turns: Iterable[tuple]) -> tuple:
    faults = {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
    seen, judged, numbers, illegal, before = set(), [], [], 0, ""
    first = last = None
    distinct = 0
    for _, turn, initial, fault, digest in turns:
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        if fault != "blank" and digest in seen:
            fault = "duplicate"
        seen.add(digest)
        faults[fault] += 1
        illegal += bool(before) and before + initial not in ("su", "ua", "au")
        before = initial
        judged.append((initial, fault))
    cost, audit = cheapest_repair(judged)
    gaps = 0 if first is None else last - first + 1 - distinct
    return conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit


def _ordered(turns: DataFrame, *more: Column) -> DataFrame:
    """Turns with NULLs as one space, and a digest of role and text that also orders turns of one number."""
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    return filled.select("*", F.md5(F.concat_ws(":", "role", "text")).alias("digest"), *more)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """For each conversation of ``turns(conv_id, turn, role, text)``, its faults and the edits that mend it.

    Turns are taken by number, NULL first, and those of one number by role and
    digest. ``gaps`` counts missing turn numbers. Each turn's first fault
    counts: ``blank``, ``duplicate`` (role and text came before) or
    ``truncated`` (no closing mark at the end). ``illegal`` counts neighbours whose roles
    cannot follow each other. ``audit`` is one letter per edit, in order:
    K(eep), R(erole), D(elete) or I(nsert). A NULL role or text counts as one
    space. An empty table gives no rows; other columns are ignored.
    """
    letters = F.regexp_replace("text", _BLANKS + r"+\z", "")
    fault = F.when(letters == "", "blank").when(~letters.rlike(r"[.!?]\z"), "truncated").otherwise("")
    initial = F.when(F.col("role") == "", " ").otherwise(F.substring("role", 1, 1))
    small = _ordered(turns).select("conv_id", "turn", initial.alias("initial"), fault.alias("fault"), "role", "digest")

    def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plans = (_plan(conv_id, group) for conv_id, group in groupby(_rows(batches), key=itemgetter(0)))
        yield from _batched(plans, *_typed(PLAN))

    dealt = small.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest")
    return dealt.drop("role").mapInArrow(planned, PLAN)


def _repaired(conv_id: int, turns: Iterator[tuple]) -> Iterator[tuple]:
    audit, last, place = next(turns)[-1], "", 0
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(turns)[1:]
        if edit == DELETE:
            continue
        last = role[:1] if edit == KEEP else DUE[last]
        yield conv_id, place, edit, role if edit == KEEP else ROLES[last], text
        place += 1


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns of each conversation: ``conv_id``, ``place`` (from 0), ``edit``, ``role`` and ``text``.

    ``plans`` come from ``plan_repairs`` for the same turns. A conversation's
    rows come out together and in order.
    """
    heads = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit("").alias("digest"))
    rows = _ordered(turns, F.lit(1).alias("part")).unionByName(heads.withColumn("part", F.lit(0)))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches), key=itemgetter(0))
        yield from _batched((row for conv_id, group in groups for row in _repaired(conv_id, group)), *_typed(TURNS))

    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "digest")
    return dealt.select("conv_id", "role", "text").mapInArrow(repaired, TURNS)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation in the result of ``apply_repairs``, as lines ``role:text``."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for_each = groupby(_rows(batches), key=itemgetter(0))
        yield from _batched(((conv_id, _digest(group)) for conv_id, group in for_each), *_typed("conv_id long, repaired_sha256 string"))

    return repaired.select("conv_id", "role", "text").mapInArrow(digests, "conv_id long, repaired_sha256 string")


def _digest(turns: Iterable[tuple]) -> str:
    whole, between = hashlib.sha256(), ""
    for _, role, text in turns:
        whole.update(f"{between}{role}:{text}".encode())
        between = "\n"
    return whole.hexdigest()
