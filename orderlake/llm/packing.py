"""Packing documents into training sequences of fixed length.

Documents are tokenized and ended by a separator id. Whole sequences are cut off the
front of long documents; the rest of each is placed by first-fit decreasing: longest
first, each into the first sequence with room, found in a tournament tree whose nodes
hold the largest room below them. Every randomised group of documents is packed on
its own, so the work spreads over the cluster and no task needs more than one group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import column_values, token_ids, tokenizer_json


def first_fit_decreasing(lengths: list[int], room: int) -> list[int]:
    """The bin of each length, none over `room`; bins are numbered from 0 without gaps."""
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    tree = [room] * (2 * leaves)
    bins = [0] * len(lengths)
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        node = 1
        while node < leaves:
            node *= 2
            if tree[node] < lengths[item]:
                node += 1
        bins[item] = node - leaves
        tree[node] -= lengths[item]
        while node > 1:
            node //= 2
            most = max(tree[2 * node], tree[2 * node + 1])
            if tree[node] == most:
                break
            tree[node] = most
    return bins


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_tokens: int = 2048,
    end_id: int = 1,
    group_tokens: int = 1 << 24,
) -> DataFrame:
    """Pack the `text` of all rows into sequences of at most `sequence_tokens` ids.

    Returns one row per piece of a document: `doc_id`; `start` and `length`, its place
    among the document's ids; `ids`, little-endian unsigned 32-bit ids; `doc_tokens`,
    the document's ids with its `end_id`; `sequence_id`; and `offset`, its place in the
    sequence. Pieces of a sequence follow each other without gaps from offset 0.

    Rows go to groups by a hash of id and text; a group ends at `group_tokens` ids.
    Null and empty texts are one piece holding only `end_id`. Null and repeated doc_ids
    are packed as documents of their own. Other columns are ignored. An empty table
    gives an empty result.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path))
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator) -> Iterator:
        from pyspark import TaskContext

        tokens = token_ids(definition.value)
        sequence, group, held = TaskContext.get().partitionId() << 33, [], 0
        for doc_id, text in column_values(batches, ["doc_id", "text"]):
            ids = tokens.encode(text) + end
            group.append((doc_id, ids))
            held += len(ids) // 4
            if held >= group_tokens:
                sequence = yield from _packed(group, sequence, sequence_tokens)
                group, held = [], 0
        yield from _packed(group, sequence, sequence_tokens)

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.cast("binary").alias("text"), F.xxhash64("doc_id", text).alias("place"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(parts, "place").sortWithinPartitions("place", "doc_id")
    kind = dict(docs.dtypes)["doc_id"]
    return rows.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def _packed(group: list[tuple], sequence: int, most: int, batch_bytes: int = 1 << 25) -> Callable:
    """Yield the pieces of one group as Arrow batches; return the next free sequence number."""
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    sizes = [len(ids) // 4 for _, ids in group]
    rests = [i for i, size in enumerate(sizes) if size % most]
    bins = dict(zip(rests, first_fit_decreasing([sizes[i] % most for i in rests], most), strict=True))
    used = [0] * (max(bins.values(), default=-1) + 1)
    full = sequence + len(used)
    rows, waiting = [], 0
    for i, (doc_id, ids) in enumerate(group):
        for start in range(0, sizes[i], most):
            length = min(most, sizes[i] - start)
            if length == most:
                at, offset, full = full, 0, full + 1
            else:
                at, offset = sequence + bins[i], used[bins[i]]
                used[bins[i]] += length
            rows.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], sizes[i], at, offset))
            waiting += 4 * length
            if waiting >= batch_bytes:
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)))
                rows, waiting = [], 0
    if rows:
        yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)))
    return full
