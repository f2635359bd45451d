"""Pack tokenized documents into as few fixed-length training sequences as possible.

Sequence lengths are small whole numbers, so however many documents there are, the packing problem
is described by one count per piece length. That table (at most ``capacity`` rows) is solved
exactly as a bin packing instance with multiplicities:

1. Dominance reduction after Martello and Toth: a longest remaining piece whose room is filled
   exactly by one other piece, or has room for only one more piece, can be settled for good,
   because no other choice for that sequence leads to fewer sequences in total.
2. What remains is packed best-fit, longest pieces first.

The result is a short list of runs ("the 500 pieces of length 700 from rank 0 go to sequences
0-499 at offset 1300"). Pieces are ranked within their length in parallel and looked up in it.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jevons.llm.byte_bpe import SPLIT_PATTERN, WordMemo
from jevons.llm.rows import map_rows, saved

SEPARATOR = 0  # id closing every document
GROUP_ROWS = 5_000  # pieces of one length that one ranking group holds, on average


class Run(NamedTuple):
    """``count`` pieces of ``length``, by rank from ``first_rank``, ``per_sequence`` to a sequence."""

    length: int
    first_rank: int
    count: int
    per_sequence: int
    first_sequence: int
    offset: int


def settle_dominating(counts: Counter, capacity: int) -> Iterator[tuple[tuple, int]]:
    """Take sequences whose content dominates every alternative out of ``counts``.

    Yields (((length, pieces per sequence), ...), number of sequences).
    """
    lengths = sorted(counts)
    for longest in reversed(lengths):
        while counts[longest]:
            room, n = capacity - longest, counts[longest]
            counts[longest] -= 1
            left = [x for x in lengths[:bisect_left(lengths, room + 1)] if counts[x]]
            counts[longest] += 1
            if not left:
                yield ((longest, 1),), n
                counts[longest] = 0
                break
            partner = left[-1]
            pair = 2 * left[0] if counts[left[0]] - (left[0] == longest) > 1 else sum(left[:2]) if len(left) > 1 else room + 1
            if partner != room and pair <= room:
                break  # several shorter pieces may do better: left for best fit
            if partner == longest:
                yield ((longest, 2),), n // 2
                counts[longest] = n % 2
            else:
                many = min(n, counts[partner])
                yield ((longest, 1), (partner, 1)), many
                counts[longest] -= many
                counts[partner] -= many


def best_fit(counts: Counter, capacity: int) -> Iterator[tuple[tuple, int]]:
    """Best-fit decreasing on counts: each piece goes where it leaves the least room."""
    by_room: dict[int, list[tuple[tuple, int]]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            room = next((r for r in range(length, capacity) if by_room[r]), capacity)
            content, many = by_room[room].pop() if room < capacity else ((), n)
            each = min(room // length, n)
            used = min(many, n // each)
            if used < many and room < capacity:
                by_room[room].append((content, many - used))
            by_room[room - each * length].append(((*content, (length, each)), used))
            n -= each * used
    for groups in by_room.values():
        yield from groups


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Run]:
    """Runs that place every counted piece; sequences are numbered from 0 and have no gaps."""
    left, ranks, sequence, runs = Counter(counts), Counter(), 0, []
    for content, many in [*settle_dominating(left, capacity), *best_fit(left, capacity)]:
        offset = 0
        for length, each in content:
            runs.append(Run(length, ranks[length], many * each, each, sequence, offset))
            ranks[length] += many * each
            offset += length * each
        sequence += many
    return runs


def byte_tokens(tokenizer_path: str) -> dict[bytes, int]:
    """Token bytes to ids of a byte-level BPE tokenizer file, special tokens left out.

    Such files write each byte as one character: visible Latin-1 characters stand for themselves,
    the other bytes, in order, for the characters from U+0100.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        stored = json.load(f)
    special = {t["content"] for t in stored.get("added_tokens", []) if t.get("special")}
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    return {bytes(map(byte.__getitem__, t)): i for t, i in stored["model"]["vocab"].items() if t not in special}


@lru_cache(maxsize=1)
def document_encoder(tokenizer_path: str) -> WordMemo:
    """Ids of whole texts by a tokenizer file; kept for the later tasks of the same Python process."""
    encoding = tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_tokens(tokenizer_path),
                                 special_tokens={})
    return WordMemo(lambda words: map(encoding.encode_ordinary, words))


def cut(ids: np.ndarray, capacity: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(piece, start, ids) of a document: whole when it fits, else full pieces after a shorter first."""
    start, end = 0, (len(ids) - 1) % capacity + 1
    for piece in range(-(-len(ids) // capacity)):
        yield piece, start, ids[start:end]
        start, end = end, end + capacity


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, keep_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]) of every document, closed by the separator."""
    def pieces(rows, encoder):
        end = np.array([SEPARATOR], "<u4").tobytes()
        for doc_id, text in rows:
            ids = np.frombuffer(encoder.ids(text or "") + end, "<u4")
            for piece, start, part in cut(ids, capacity):
                yield (doc_id, piece, start, len(part), zlib.crc32(part), *((part.tolist(),) if keep_ids else ()))

    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT" + ", ids ARRAY<INT>" * keep_ids
    return map_rows(docs.select("doc_id", "text"), pieces, schema, partial(document_encoder, tokenizer_path))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with its sequence_id and offset in that sequence.

    Null and empty texts give one piece that holds only the separator. Repeated rows are packed as
    often as they occur. An empty table gives no rows. Columns other than doc_id and text are
    ignored. ``keep_ids`` adds the token ids themselves.
    """
    pieces = saved(tokenized_pieces(docs, tokenizer_path, capacity, keep_ids), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    runs = pieces.sparkSession.createDataFrame(
        plan_sequences(counts, capacity),
        "length BIGINT, first_rank BIGINT, count BIGINT, per_sequence BIGINT, first_sequence BIGINT, offset BIGINT",
    )
    salts = 1 + max(counts.values(), default=0) // GROUP_ROWS
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = salted.groupBy("length", "salt").count().select(
        "length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = salted.withColumn("rank", F.row_number().over(within) - 1).join(groups, ["length", "salt"])
    p, r = ranked.withColumn("rank", F.col("rank") + F.col("earlier")).alias("p"), F.broadcast(runs).alias("r")
    at = F.col("p.rank") - F.col("r.first_rank")
    return p.join(r, (F.col("p.length") == F.col("r.length")) & (at >= 0) & (at < F.col("r.count"))).select(
        *(F.col(f"p.{c}") for c in pieces.columns),
        (F.col("r.first_sequence") + F.floor(at / F.col("r.per_sequence"))).alias("sequence_id"),
        (F.col("r.offset") + at % F.col("r.per_sequence") * F.col("p.length")).alias("offset"),
    )
