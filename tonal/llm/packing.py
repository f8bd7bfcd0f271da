"""Packing of documents into training sequences of several permitted lengths.

Long documents are cut into full sequences and a rest. All pieces are placed from the longest down:
each goes into the open sequence with the least room that still holds it, or opens a new one of the
permitted length that costs least per token, given what is left to pack. At the end every sequence
shrinks to the shortest permitted length that holds its contents.

Each task packs its own documents in blocks, so nothing is shuffled and memory is bounded; a block
wastes at most the room in its last few sequences.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

#: Permitted sequence lengths in tokens.
CAPACITIES = (1024, 2048, 4096, 8192)
#: Documents packed together.
BLOCK_ROWS = 100_000
#: Cost of any sequence in tokens, and the length at which attention costs as much as the rest.
SEQUENCE_COST, ATTENTION_LENGTH = 64, 32_768


def sequence_cost(capacity: int) -> float:
    return SEQUENCE_COST + capacity + capacity**2 / ATTENTION_LENGTH


def best_fit(lengths: Sequence[int], capacities: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Sequence and position of each piece, in the given order, and the final length of each sequence."""
    capacities = sorted(capacities)
    order = sorted(range(len(lengths)), key=lambda n: -lengths[n])
    sequences, positions = [0] * len(lengths), [0] * len(lengths)
    used: list[int] = []
    rooms: list[int] = []
    with_room: dict[int, list[tuple[int, int]]] = {}
    left = sum(lengths)
    for n in order:
        length = lengths[n]
        at = bisect_left(rooms, length)
        if at < len(rooms):
            room = rooms[at]
            sequence, capacity = with_room[room].pop()
            if not with_room[room]:
                rooms.pop(at)
        else:
            fitting = [c for c in capacities if c >= length]
            capacity = min(fitting, key=lambda c: sequence_cost(c) / max(min(c, left), 1))
            sequence, room = len(used), capacity
            used.append(0)
        sequences[n], positions[n] = sequence, used[sequence]
        used[sequence] += length
        left -= length
        room -= length
        if not with_room.setdefault(room, []):
            insort(rooms, room)
        with_room[room].append((sequence, capacity))
    return sequences, positions, [capacities[bisect_left(capacities, size)] for size in used]


def _pack(batches: Iterator[pa.RecordBatch], capacities: Sequence[int], block_rows: int) -> Iterator[pa.RecordBatch]:
    first = TaskContext.get().partitionId() << 40
    longest = max(capacities)
    held: list[pa.RecordBatch] = []

    def packed() -> pa.RecordBatch:
        nonlocal first
        rows = pa.Table.from_batches(held).combine_chunks()
        sizes = np.maximum(rows["length"].to_numpy(), 0)
        parts = np.maximum(-(-sizes // longest), 1)
        owner = np.repeat(np.arange(len(sizes)), parts)
        start = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * longest
        length = np.minimum(sizes[owner] - start, longest)
        sequences, positions, final = best_fit(length.tolist(), capacities)
        sequences = np.array(sequences, np.int64)
        columns = [rows["doc_id"].combine_chunks().take(pa.array(owner)), start, length, first + sequences, np.array(positions, np.int64)]
        columns.append(np.array(final, np.int64)[sequences])
        first += len(final)
        return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], NAMES)

    for batch in batches:
        for at in range(0, len(batch), block_rows):
            held.append(batch.slice(at, block_rows))
            if sum(map(len, held)) >= block_rows:
                yield packed()
                held.clear()
    if sum(map(len, held)):
        yield packed()


NAMES = ["doc_id", "start", "length", "sequence_id", "position", "capacity"]


def pack_documents(docs: DataFrame, length: Column | None = None, capacities: Sequence[int] = CAPACITIES, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Place every row of ``docs`` in sequences: ``doc_id, start, length, sequence_id, position, capacity``.

    A row per piece: ``length`` tokens of the document from ``start`` stand in ``sequence_id`` from
    ``position``; the sequence has ``capacity`` tokens. By default a document's tokens are the UTF-8
    bytes of ``text`` and an end mark, as byte-level models read it; ``length`` gives other counts.
    A null or negative count is an empty piece. Repeated rows are packed each.
    """
    if length is None:
        length = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) + 1
    rows = docs.select("doc_id", F.coalesce(length.cast("long"), F.lit(0)).alias("length"))
    types = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{name} long" for name in NAMES[1:])
    return rows.mapInArrow(lambda batches: _pack(batches, capacities, block_rows), types)
