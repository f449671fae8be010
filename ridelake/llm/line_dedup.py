"""Remove lines that repeat or nearly repeat an earlier line, anywhere in a corpus.

The tokens of a line are its words, or all of them together if it has fewer
than five; two lines match if the Jaccard similarity of their token sets is high
enough. The search is an exact set-similarity join: tokens are ordered from rare
to frequent, so that similar lines must share one of their first tokens. Of the
lines that do, only those that have a partner there at a place, of a length and
with a signature that allow the similarity are compared in full.

Lines with the same tokens are joined first and take part as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.words import line_tokens, mix
from ridelake.operators.components import smallest_reachable
from ridelake.operators.enrich import maybe_broadcast
from ridelake.sinks.workspace import cut_lineage, free_unused_files
from ridelake.sources.tables import read_table

SIMILARITY = 0.8
BLOCK_CHARS = 1 << 20  # texts are handled together up to this length
CROWD = 1000  # lines compared in one place; groups above it are dealt out
CROWD_TOKENS = 1 << 20  # the same for their tokens
ROWS = 8192  # links per batch of output
HELD_POSTINGS = 1 << 19  # postings filtered together; tokens that occur more often are not filtered
NARROW = 80  # lines with more tokens have signatures of two words
COUNTERS = 1 << 18  # shared by all tokens; they only order them


def counter_of(tokens: np.ndarray) -> np.ndarray:
    """Which of the ``COUNTERS`` counters a token shares."""
    return (tokens >> np.uint64(46)).astype(np.int64)


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """The ids and texts of rows, in blocks of bounded length; a longer text is a block of its own."""
    ids, texts, chars = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            text = text.as_py()
            if texts and chars + len(text) > BLOCK_CHARS:
                yield ids, texts
                ids, texts, chars = [], [], 0
            ids.append(doc_id.as_py())
            texts.append(text)
            chars += len(text)
    if texts:
        yield ids, texts


def token_ranks(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Each token counter's place when ordered from rare to frequent, and whether it is too frequent to filter.

    All lines of ``docs(doc_id, text)`` are counted.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for _, texts in text_blocks(batches):
            counts += np.bincount(counter_of(line_tokens("\n".join(texts))[0]), minlength=COUNTERS)
        used = np.flatnonzero(counts)
        yield pa.record_batch({"counter": used, "n": counts[used]})

    rows = docs.mapInArrow(counted, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts, ranks = np.zeros(COUNTERS, np.int64), np.zeros(COUNTERS, np.uint32)
    counts[rows["counter"].to_numpy()] = rows["n"].to_numpy()
    ranks[np.argsort(counts, kind="stable")] = np.arange(COUNTERS, dtype=np.uint32)
    return ranks, counts > HELD_POSTINGS


def line_sets(texts: list[str], ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The token sets of all lines, rarest token first: tokens, the size of each set, its text's place and its line there."""
    tokens, lines = line_tokens("\n".join(texts))
    new = np.ones(len(lines), bool)
    new[1:] = lines[1:] != lines[:-1]
    number = np.cumsum(new).astype(np.uint64)
    place = ranks[counter_of(tokens)].astype(np.uint64)
    order = np.argsort((number << np.uint64(36)) | (place << np.uint64(16)) | (tokens & np.uint64(0xFFFF)))
    tokens, lines = tokens[order], lines[order]
    new[1:] = (tokens[1:] != tokens[:-1]) | (lines[1:] != lines[:-1])
    tokens, lines = tokens[new], lines[new]
    lines, sizes = np.unique(lines, return_counts=True)
    first_lines = np.cumsum([0] + [text.count("\n") + 1 for text in texts])
    owner = np.searchsorted(first_lines, lines, "right") - 1
    return tokens, sizes, owner, lines - first_lines[owner]


def prefix_length(size: np.ndarray, similarity: float) -> np.ndarray:
    """How many first tokens must hold one that any similar set shares."""
    return size - np.ceil(similarity * size - 1e-9).astype(np.int64) + 1


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Lines of ``docs(doc_id, text)`` that match an earlier one, by document id and line.

    Matching lines form classes, with those that match one of their members,
    and the first line of each class stays. Returns ``doc_id``, ``line`` (from
    0) and that first line, ``first_doc_id`` and ``first_line``. No two lines
    that are left match.
    Lines without words are left alone, as are rows with a NULL id or text. Rows that repeat an id have the same lines, which are not
    repeats of each other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    ranks, frequent = token_ranks(docs)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_blocks(batches):
            tokens, sizes, owner, lines = line_sets(texts, ranks)
            if not len(sizes):
                continue
            starts, firsts = np.cumsum(sizes) - sizes, prefix_length(sizes, similarity)
            kept = np.arange(len(tokens)) - np.repeat(starts, sizes) < np.repeat(firsts, sizes)
            offsets = np.concatenate([[0], np.cumsum(firsts)]).astype(np.int32)
            content = mix(np.add.reduceat(mix(tokens), starts, dtype=np.uint64))
            low, high = signatures(tokens, sizes, starts)
            yield pa.record_batch({
                "content": content.view(np.int64), "doc_id": np.array(ids, np.int64)[owner], "line": lines.astype(np.int32),
                "size": sizes.astype(np.int32), "low": low.view(np.int64), "high": high.view(np.int64),
                "tokens": pa.ListArray.from_arrays(offsets, (tokens[kept] >> np.uint64(32)).astype(np.uint32).view(np.int32)),
            })

    columns = "content long, doc_id long, line int, size int, low long, high long, tokens array<int>"
    lines = cut_lineage(docs.mapInArrow(listed, columns))
    copies = lines.groupBy("content").agg(F.min(F.struct("doc_id", "line")).alias("id"), F.count("*").alias("n"))
    copies = maybe_broadcast(cut_lineage(copies.where("n > 1").drop("n")))
    item = F.struct("doc_id", "line")
    sets = lines.join(copies, "content", "left").where(F.col("id").isNull() | (F.col("id") == item))
    # The smallest sets match only their copies, which are joined already.
    sets = sets.where(F.col("size") >= similarity * (F.col("size") + 1) - 1e-9)
    load = F.greatest(F.lit(1 / CROWD), F.col("size") / CROWD_TOKENS)
    postings = lines.agg(F.sum(F.size("tokens"))).first()[0] or 0
    members = _with_partners(sets, similarity, frequent, 1 + postings // HELD_POSTINGS)
    members = cut_lineage(members.dropDuplicates(["key", "doc_id", "line"]).withColumn("load", load))
    free_unused_files(docs.sparkSession)  # the postings
    # Of tokens shared by the same lines, the first in order stands for all.
    groups = members.groupBy("key").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id", "line")).alias("who"), F.sum("place").alias("places"), F.ceil(F.sum("load")).alias("parts")
    )
    groups = groups.where("n > 1").groupBy("who", "n").agg(F.min_by(F.struct("key", "parts"), F.struct("places", "key")).alias("first"))
    members = cut_lineage(members.join(groups.select("first.*"), "key"))
    tokens = maybe_broadcast(cut_lineage(_token_sets(docs, members.select("doc_id", "line").distinct(), ranks)))
    free_unused_files(docs.sparkSession)

    # Each part of a group is joined up in itself, then across parts.
    part = F.pmod(F.xxhash64("doc_id", "line"), "parts")
    alone = members.withColumn("cell", part).withColumn("class", item)
    links = cut_lineage(_links(alone.join(tokens, ["doc_id", "line"]), similarity))
    free_unused_files(docs.sparkSession)  # the token sets that travelled
    crowded = members.where("parts > 1")
    if not crowded.isEmpty():
        across = _across_parts(crowded, smallest_reachable(links)).join(tokens, ["doc_id", "line"])
        links = links.unionByName(_links(across, similarity))
    classes = smallest_reachable(links)

    known = lines.select("content", "doc_id", "line").join(copies, "content", "left").withColumn("id", F.coalesce("id", item))
    match = F.coalesce("component", "id")
    repeated = known.join(maybe_broadcast(classes.withColumnRenamed("id", "member")), F.col("id") == F.col("member"), "left")
    repeated = repeated.where(item != match)
    return repeated.select("doc_id", "line", match["doc_id"].alias("first_doc_id"), match["line"].alias("first_line")).distinct()


def signatures(tokens: np.ndarray, sizes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two words for each set: whether an odd number of its tokens fall on each bit.

    Sets that differ in n tokens differ in at most n bits. Smaller sets use just the first word; both words of
    a larger one, joined by exclusive or, give what it would have as a smaller one.
    """
    bit = (tokens >> np.uint64(20)) & np.repeat(np.where(sizes > NARROW, 127, 63), sizes).astype(np.uint64)
    ones = np.uint64(1) << (bit & np.uint64(63))
    return tuple(np.bitwise_xor.reduceat(np.where(half, ones, np.uint64(0)), starts) for half in (bit < 64, bit >= 64))


def _have_partners(key: np.ndarray, size: np.ndarray, place: np.ndarray, low: np.ndarray, high: np.ndarray, similarity: float) -> np.ndarray:
    """Which postings, ordered by key and size, have one of the same key that they may be similar to."""
    low, high = low.view(np.uint64), high.view(np.uint64)
    found = np.zeros(len(key), bool)
    here = np.arange(len(key))
    for step in range(1, len(key)):
        here = here[here + step < len(key)]
        there = here + step
        near = (key[here] == key[there]) & (size[here] >= similarity * size[there] - 1e-9)
        here, there = here[near], there[near]  # later ones are larger still
        if not len(here):
            break
        both = size[here] + size[there]
        one, two = low[here] ^ low[there], high[here] ^ high[there]
        wide = size[here] > NARROW
        apart = np.where(wide, np.bitwise_count(one) + np.bitwise_count(two), np.bitwise_count(one ^ two))
        left = np.minimum(size[here] - place[here], size[there] - place[there])
        may = (apart <= both * (1 - similarity) / (1 + similarity) + 1e-9) & (left >= both * similarity / (1 + similarity) - 1e-9)
        found[here[may]] = found[there[may]] = True
    return found


POSTING = {"key": "u4", "size": "i4", "place": "i4", "low": "u8", "high": "u8", "doc_id": "i8", "line": "i4"}


def _with_partners(sets: DataFrame, similarity: float, frequent: np.ndarray, parts: int) -> DataFrame:
    """The postings of ``sets`` whose token has another one that place, size and signature allow to be similar.

    Postings are dealt by token to ``parts`` and travel as packed arrays. Those of ``frequent`` tokens are all
    kept, wherever they are.
    """
    schema = ", ".join(["part long, apart boolean", *(f"{name} binary" for name in POSTING)])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            lengths = np.diff(lists.offsets.to_numpy())
            token = lists.flatten().to_numpy().view(np.uint32)
            place = np.arange(len(token)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            columns = {name: np.repeat(batch.column(name).to_numpy(), lengths) for name in ("size", "low", "high", "doc_id", "line")}
            columns |= {"key": token, "place": place}
            part = 2 * (token % np.uint32(parts)).astype(np.int64) + frequent[counter_of(token.astype(np.uint64) << np.uint64(32))]
            order = np.argsort(part, kind="stable")
            found, starts = np.unique(part[order], return_index=True)
            rows = {"part": found // 2, "apart": found % 2 == 1}
            for name, kind in POSTING.items():
                pieces = np.split(columns[name][order].astype(kind), starts[1:]) if len(found) else []
                rows[name] = pa.array([piece.tobytes() for piece in pieces], pa.binary())
            yield pa.record_batch(rows)

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, []

        def postings(rows: list[tuple], apart: bool) -> pa.RecordBatch:
            column = {name: np.frombuffer(b"".join(row[i] for row in rows), kind) for i, (name, kind) in enumerate(POSTING.items())}
            if not apart:
                order = np.argsort((column["key"].astype(np.uint64) << np.uint64(32)) | column["size"].astype(np.uint64))
                column = {name: values[order] for name, values in column.items()}
                kept = _have_partners(*(column[name] for name in ("key", "size", "place", "low", "high")), similarity)
                column = {name: values[kept] for name, values in column.items()}
            return pa.record_batch({"key": column["key"].astype(np.int64)} | {name: column[name] for name in ("doc_id", "line", "size", "place")})

        for batch in batches:
            for part, apart, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if apart:
                    yield postings([row], True)
                    continue
                if part != last and held:
                    yield postings(held, False)
                    held = []
                last = part
                held.append(row)
        if held:
            yield postings(held, False)

    lists = sets.select("doc_id", "line", "size", "low", "high", "tokens").mapInArrow(packed, schema)
    dealt = lists.repartition("part", F.when(F.col("apart"), F.xxhash64("doc_id"))).sortWithinPartitions("part")
    return dealt.mapInArrow(filtered, "key long, doc_id long, line int, size int, place int")


def _token_sets(docs: DataFrame, wanted: DataFrame, ranks: np.ndarray) -> DataFrame:
    """All tokens of the ``wanted(doc_id, line)`` lines, as 32-bit integers in ``tokens``."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = {doc_id: sorted(lines) for doc_id, lines in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True)}
            for ids, texts in text_blocks(iter([batch])):
                asked = []
                for doc_id, text in zip(ids, texts, strict=True):
                    lines = text.split("\n")
                    asked.append("\n".join(lines[line] for line in places[doc_id]))
                tokens, sizes, owner, lines = line_sets(asked, ranks)
                data, ends = tokens.astype(np.uint32).tobytes(), (4 * np.cumsum(sizes)).tolist()
                found = [ids[i] for i in owner], [places[ids[i]][line] for i, line in zip(owner, lines, strict=True)]
                sets = [data[end - 4 * size : end] for size, end in zip(sizes.tolist(), ends, strict=True)]
                yield pa.record_batch([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int32()), pa.array(sets, pa.binary())], ["doc_id", "line", "tokens"])

    places = wanted.groupBy("doc_id").agg(F.collect_set("line").alias("wanted"))
    found = docs.join(maybe_broadcast(cut_lineage(places)), "doc_id").select("doc_id", "text", "wanted")
    return found.mapInArrow(full, "doc_id long, line int, tokens binary")


def _across_parts(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Cells in which all ``members`` of a ``key`` meet those of its other classes.

    Only members outside the largest class of their key are dealt to all of
    its parts, so a large group of similar lines is not multiplied.
    """
    item, parts, others = F.struct("doc_id", "line"), F.col("parts"), F.col("others")
    named = members.withColumn("item", item).join(classes.withColumnRenamed("id", "item"), "item", "left")
    named = named.withColumn("class", F.coalesce("component", "item")).drop("component", "item")
    loads = named.groupBy("key", "class").agg(F.sum("load").alias("load"))
    largest = F.max(F.struct("load", "class"))
    mixed = loads.groupBy("key").agg(
        F.count("*").alias("n"), largest["class"].alias("largest"), F.ceil(F.sum("load") - largest["load"]).alias("others")
    )
    mixed = mixed.where("n > 1").withColumn("others", F.greatest("others", F.lit(1))).drop("n")
    met, place = cut_lineage(named.join(mixed, "key")), F.xxhash64("doc_id", "line")
    every = met.withColumn("row", F.explode(F.sequence(F.lit(0), others - 1))).withColumn("column", F.pmod(place, parts))
    outside = met.where(F.col("class") != F.col("largest")).withColumn("row", F.pmod(place, others))
    outside = outside.withColumn("column", F.explode(F.sequence(F.lit(0), parts - 1)))
    cells = every.unionByName(outside).withColumn("cell", F.col("row") * parts + F.col("column"))
    return cells.dropDuplicates(["key", "cell", "doc_id", "line"])


def _links(members: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(src, dst)`` of matching lines that join up all classes which have such a pair in a ``key`` and ``cell``.

    Lines of one ``class`` are not compared, nor are classes once they are
    joined. Tokens before the shared one are taken as not shared, which holds
    for the first token that two lines share.
    """
    share = similarity / (1 + similarity)

    def similar(a: list, b: list) -> bool:
        if min(a[0] - a[1], b[0] - b[1]) < share * (a[0] + b[0]) - 1e-9:
            return False
        for line in (a, b):
            if isinstance(line[2], bytes):
                line[2] = set(memoryview(line[2]).cast("I"))
        common = len(a[2] & b[2])
        return common >= similarity * (a[0] + b[0] - common) - 1e-9

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, joined, groups, found = None, {}, {}, []
        for batch in batches:
            for key, cell, doc_id, line, size, at, first_id, first_line, tokens in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (key, cell) != place:
                    place, joined, groups = (key, cell), {}, {}
                new = [size, at, tokens, doc_id, line]
                own = (first_id, first_line)
                while own in joined:
                    own = joined[own]
                for other in [x for x in groups if x != own]:
                    group = groups[other]
                    i = next((i for i, old in enumerate(group) if similar(old, new)), None)
                    if i is None:
                        continue
                    found.append(({"doc_id": group[i][3], "line": group[i][4]}, {"doc_id": doc_id, "line": line}))
                    group[0], group[i] = group[i], group[0]  # what matched once is tried first
                    group += groups.pop(own, [])
                    joined[own] = own = other
                groups.setdefault(own, []).append(new)
                if len(found) >= ROWS:
                    yield links(found)
                    found = []
        yield links(found)

    def links(rows: list[tuple]) -> pa.RecordBatch:
        line = pa.struct([("doc_id", pa.int64()), ("line", pa.int32())])
        columns = zip(*rows, strict=True) if rows else ([], [])
        return pa.record_batch([pa.array(c, line) for c in columns], ["src", "dst"])

    dealt = members.select("key", "cell", "doc_id", "line", "size", "place", "class.doc_id", "class.line", "tokens")
    dealt = dealt.toDF("key", "cell", "doc_id", "line", "size", "place", "first_id", "first_line", "tokens").repartition("key", "cell")
    line = "struct<doc_id: long, line: int>"
    return dealt.sortWithinPartitions("key", "cell", "doc_id", "line").mapInArrow(matched, f"src {line}, dst {line}")


def without_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` with the lines listed in ``repeated(doc_id, line)`` cut out of ``text``; other columns stay."""
    gone = repeated.groupBy(F.col("doc_id").alias("gone_id")).agg(F.collect_set("line").alias("gone_lines"))
    lines = F.split("row.text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone_lines"))
    text = F.when(F.col("gone_lines").isNull(), F.col("row.text")).otherwise(F.array_join(F.transform(left, lambda i: lines[i]), "\n"))
    rows = docs.select(F.struct("*").alias("row"))  # kept apart from the columns joined here
    joined = rows.join(maybe_broadcast(cut_lineage(gone)), F.col("row.doc_id") == F.col("gone_id"), "left")
    return joined.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the documents that repeats or nearly repeats an earlier one."""
    return repeated_lines(read_table(spark, tables_dir, "documents"))
