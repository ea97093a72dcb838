"""Best-fit packing of documents into training sequences of a fixed number of tokens.

Documents are encoded once, and only those longer than a sequence are cut. The packing is then
planned on the number of pieces of each length alone, at most ``capacity`` integers, and the
plan is joined back to the pieces:

* A piece above a third of the capacity is large. At most two large pieces fit in a sequence, so
  the longest is matched greedily with the longest partner that still fits.
* The other pieces, longest first, go to the sequence with the smallest gap that holds them.

Equal sequences are planned together as one pattern with a count, so planning takes the same
time for a thousand documents as for a trillion.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphyard.llm.text import read
from graphyard.llm.tokens import encoder, tokenizer_path
from graphyard.session import store

CAPACITY = 1024
END_ID = 2
SALTS = 64
TEXTS = 512  # texts encoded at once


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents as runs of at most ``capacity`` tokens, each document closed by ``end_id``.

    Columns: the id, ``piece``, ``start``, ``length`` and ``ids``, the tokens. Of a document that is
    cut, the first piece may be shorter and the others are full. A NULL or empty text is one piece
    with ``end_id`` alone.
    """
    with open(tokenizer, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec.value).encode
        for batch in (b.slice(at, TEXTS) for b in batches for at in range(0, b.num_rows, TEXTS)):
            out, encoded = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                encoded.append(encode(text) + end)
                total = len(encoded[-1]) // 4
                start, stop = 0, (total - 1) % capacity + 1
                for piece in range((total - 1) // capacity + 1):
                    out.append((row, piece, start, stop - start))
                    start, stop = stop, stop + capacity
            # The pieces lie one after the other, so their lengths alone cut the ids of the batch.
            rows, piece, start, length = np.array(out, dtype=np.int64).reshape(-1, 4).T
            ids = pa.array(np.frombuffer(b"".join(encoded), dtype="<u4").astype(np.int32))
            cuts = pa.array(np.append(0, np.cumsum(length)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.ListArray.from_arrays(cuts, ids)],
                names=["id", "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).mapInArrow(
        cut, f"id {kind}, piece int, start long, length long, ids array<int>").withColumnRenamed("id", id_col)


def plan_patterns(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[tuple[int, int]]]]:
    """Pack pieces given as counts by length; returns patterns ``(how often, [(length, copies)])``."""
    left = Counter({n: c for n, c in counts.items() if c > 0})
    gaps: dict[int, list[tuple[int, list[tuple[int, int]]]]] = defaultdict(list)
    open_gaps: list[int] = []

    def add(gap: int, times: int, content: list[tuple[int, int]]) -> None:
        if gap not in gaps or not gaps[gap]:
            insort(open_gaps, gap)
        gaps[gap].append((times, content))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        fits = next((n for n in reversed(large) if n + longest <= capacity and (n != longest or left[n] > 1)), None)
        if fits is None:
            times, content = left[longest], [(longest, 1)]
        elif fits == longest:
            times, content = left[longest] // 2, [(longest, 2)]
        else:
            times, content = min(left[longest], left[fits]), [(longest, 1), (fits, 1)]
        for n, copies in content:
            left[n] -= times * copies
        add(capacity - sum(n * c for n, c in content), times, content)
        large = [n for n in large if left[n]]

    for size in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[size]:
            at = bisect_left(open_gaps, size)
            if at == len(open_gaps):
                each = capacity // size
                full, rest = divmod(left[size], each)
                if full:
                    add(capacity - each * size, full, [(size, each)])
                if rest:
                    add(capacity - rest * size, 1, [(size, rest)])
                left[size] = 0
                break
            gap = open_gaps[at]
            times, content = gaps[gap].pop()
            if not gaps[gap]:
                open_gaps.pop(at)
            each = gap // size
            full = min(times, left[size] // each)
            if full:
                add(gap - each * size, full, [*content, (size, each)])
                left[size] -= full * each
            if full < times and left[size]:
                add(gap - left[size] * size, 1, [*content, (size, left[size])])
                left[size], full = 0, full + 1
            if full < times:
                add(gap, times - full, content)
    return [group for groups in gaps.values() for group in groups]


def _slots(patterns: list[tuple[int, list[tuple[int, int]]]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length, which of its pieces (numbered from 0) go to which sequences:
    ``(length, first, end, copies in a sequence, first sequence, offset of the first copy)``."""
    slots, given, sequence = [], Counter(), 0
    for times, content in patterns:
        offset = 0
        for length, copies in content:
            first = given[length]
            given[length] += times * copies
            slots.append((length, first, given[length], copies, sequence, offset))
            offset += length * copies
        sequence += times
    return slots


def pack(pieces: DataFrame, keys: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, rows with a ``length`` from 1 to ``capacity``.

    ``keys`` tell the pieces apart; rows that agree in them are packed one by one as well. The
    pieces of a length are numbered in ``SALTS`` parts at once, so one common length is not one
    task's work. An empty table gives no rows.
    """
    spark = pieces.sparkSession
    salted = store(pieces.withColumn("_salt", F.pmod(F.xxhash64(*keys), F.lit(SALTS)).cast("int"))
                   .repartition("length", "_salt").sortWithinPartitions("length", "_salt", *keys)
                   .withColumn("_at", F.monotonically_increasing_id()), tag="pieces")
    # A part's rows lie in one partition, one after the other: at most capacity * SALTS rows here.
    parts = sorted(map(tuple, salted.groupBy("length", "_salt").agg(F.count("*"), F.min("_at")).collect()))
    before, counts = [], Counter()
    for length, salt, n, first in parts:
        before.append((length, salt, counts[length] - first))
        counts[length] += n
    slots = _slots(plan_patterns(counts, capacity))
    before = spark.createDataFrame(before, "length long, _salt int, _shift long")
    slots = spark.createDataFrame(slots, "length long, _first long, _end long, _copies long, _sequence long, _offset long")
    number = F.col("_at") + F.col("_shift")
    local = F.col("_number") - F.col("_first")
    numbered = salted.join(F.broadcast(before), ["length", "_salt"]).withColumn("_number", number)
    placed = numbered.join(F.broadcast(slots.withColumnRenamed("length", "_length")),
                           (F.col("length") == F.col("_length")) & (F.col("_number") >= F.col("_first")) & (F.col("_number") < F.col("_end")))
    return placed.select(*pieces.columns,
                         (F.col("_sequence") + F.floor(local / F.col("_copies"))).alias("sequence_id"),
                         (F.col("_offset") + local % F.col("_copies") * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and pack them; see :func:`token_pieces` and :func:`pack`."""
    return pack(token_pieces(docs, tokenizer or tokenizer_path(), capacity), ["doc_id", "piece"], capacity)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 1024 tokens, with the CRC-32 of
    each piece's ids as little-endian unsigned 32-bit integers. Only the checksums go through the packing."""
    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        tokens, cuts = ids.values.to_numpy().astype("<u4"), ids.offsets.to_pylist()
        return pa.array([zlib.crc32(tokens[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64())

    pieces = store(token_pieces(read(spark, folder, "documents"), tokenizer_path()), tag="token_pieces")
    return pack(pieces.select("doc_id", "piece", "start", "length", checksum("ids").alias("ids_crc32")), ["doc_id", "piece"])
