"""Join documents whose sets of word n-grams have a high Jaccard similarity, and group them.

Documents with equal sets form one class and are compared once. Classes are found through index
lists: a set is ordered from rare to frequent shingles, and two similar sets must share one of the
first few, so only those are indexed. Two relations between sets then save work:

* Lists are cut into blocks by set size. From its position in a set, a shingle tells how much can
  still be shared after it, hence how large a partner may be; blocks beyond that are skipped.
* Sets in a block are first compared with one leader. Sets similar to the leader already belong
  together and are not compared with each other. The others share much with the leader too, so what
  they share with the rest follows from how each differs from the leader: only these few shingles
  are kept and compared, block by block, and only links that join groups leave a block.

More and more pairs share a rare shingle by chance as the documents grow in number. Every pair is
therefore first judged by sketches, small bit maps that show when two sets differ too much for a
link, and texts are moved only for the pairs that remain.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jevons.llm.components import connected_components
from jevons.llm.rows import SLICE, map_rows, saved, slices

#: Most frequent shingles whose counts order the sets; a summary of fixed size, whatever the input.
FREQUENT = 1 << 18
FREQUENT_PER_TASK = 1 << 16
SLOTS = 1 << 24  # of the bit map that picks texts to compare
FOLD_AT = 1 << 19  # shingles a task holds before it sums them up
TILE_SETS, TILE_SHINGLES = 256, 1 << 21  # about what one side of a block of comparisons holds
CLOSE = 0.6  # share in common with a leader from which sets are compared by their differences from it

BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    tables = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    return tables[0], tables[1]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``width`` words, A-Z lower-cased.

    Words are separated by ASCII white space. A shorter text is one run; one without words has none.
    """
    raw = np.frombuffer(text.encode().lower(), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], SPACE[raw], [True]])))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    power, inverse = _powers(1 << max(17, len(raw).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[raw] * power[:len(raw)], dtype=np.uint64)])
    words = _mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = _mixed(total + words[i:len(words) - width + 1 + i])
    return np.unique(total)


def _set_key(found: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


def sketch(found: np.ndarray) -> bytes:
    """A bit map in which every shingle of a set flips one bit; larger sets have longer maps.

    Two sets differ in at least as many shingles as their maps differ in bits.
    """
    size = 1 << max(8, len(found).bit_length())
    flips = np.bincount((found % np.uint64(size)).astype(np.int64), minlength=size)
    return np.packbits((flips & 1).astype(bool)).tobytes()


def _folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of the shortest one's length; the parts of longer ones are laid over each other."""
    width = min(map(len, sketches))
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint8).reshape(-1, width)) for s in sketches]).view(np.uint64)


class FrequentItems:
    """Misra-Gries summary: counts of the most frequent items, in memory of fixed size."""

    def __init__(self, limit: int):
        self.limit, self.held, self.size = limit, [], 0
        self.items, self.counts = np.empty(0, np.uint64), np.empty(0, np.int64)

    def add(self, items: np.ndarray) -> None:
        self.held.append(items)
        self.size += len(items)
        if self.size > FOLD_AT:
            self.fold()

    def fold(self) -> None:
        new, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *self.held]), return_counts=True)
        items, at = np.unique(np.concatenate([self.items, new]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([self.counts, counts]), len(items)).astype(np.int64)
        if len(items) > self.limit:
            counts -= np.partition(counts, -self.limit - 1)[-self.limit - 1]
        self.items, self.counts = items[counts > 0], counts[counts > 0]
        self.held, self.size = [], 0


def _profiles(docs: DataFrame, width: int) -> DataFrame:
    """A row per document (doc_id, n_shingles, set_key, sketch), and each task's frequent shingles with counts."""
    def profile(batches):
        frequent = FrequentItems(FREQUENT_PER_TASK)
        names = ["doc_id", "n_shingles", "set_key", "sketch", "shingle", "count"]
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                sets = [shingles(t or "", width) for t in part.column(1).to_pylist()]
                for s in sets:
                    frequent.add(s)
                none = pa.nulls(len(sets), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_set_key(s) for s in sets], pa.int64()),
                     pa.array([sketch(s) for s in sets], pa.binary()), none, none], names)
        frequent.fold()
        none = pa.nulls(len(frequent.items), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, pa.nulls(len(none), pa.binary()), pa.array(frequent.items.view(np.int64)),
             pa.array(frequent.counts)], names)

    return docs.select("doc_id", "text").mapInArrow(
        profile, "doc_id BIGINT, n_shingles BIGINT, set_key BIGINT, sketch BINARY, shingle BIGINT, count BIGINT")


def _index(docs: DataFrame, width: int, percent: int, frequent: np.ndarray, counts: np.ndarray) -> DataFrame:
    """Index entries (shingle, set_key, size, position): the rarest shingles of each set, once per task."""
    def entries(batches):
        seen = set()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                columns = [[np.empty(0, np.int64)] for _ in range(4)]
                for text in batch.column(0).slice(start, SLICE).to_pylist():
                    found = shingles(text or "", width)
                    key, n = _set_key(found), len(found)
                    if not n or key in seen:
                        continue
                    seen.add(key)
                    length = n + percent * n // -100 + 1
                    at = np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)
                    common = frequent[at] == found
                    chosen = found[~common][:length]
                    if len(chosen) < length:
                        rest = found[common][np.argsort(counts[at[common]], kind="stable")]
                        chosen = np.concatenate([chosen, rest[:length - len(chosen)]])
                    for column, values in zip(columns, (chosen.view(np.int64), np.full(length, key),
                                                        np.full(length, n), np.arange(length)), strict=True):
                        column.append(values)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns],
                                                 ["shingle", "set_key", "size", "position"])

    return docs.select("text").mapInArrow(entries, "shingle BIGINT, set_key BIGINT, size BIGINT, position BIGINT")


def _band(size: Column, percent: int) -> Column:
    """Sizes that differ by no more than the threshold allows lie in the same or in adjacent bands."""
    return F.floor(F.log(size.cast("double")) / float(np.log(100 / percent)) + 1e-9)


def _marked(ids: DataFrame) -> np.ndarray:
    """A bit map of fixed size in which the (hashed) slot of every id is set."""
    def mark(batches):
        found = np.zeros(SLOTS, bool)
        for batch in batches:
            found[batch.column(0).to_numpy()] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(found).tobytes()], pa.binary())], ["bits"])

    parts = ids.select(_slot("doc_id")).repartition(4).mapInArrow(mark, "bits BINARY").collect()
    return np.bitwise_or.reduce([np.zeros(SLOTS // 8, np.uint8), *(np.frombuffer(p["bits"], np.uint8) for p in parts)])


def _slot(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(SLOTS))


def _judged(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` that may be linked (``may_link``) or look ``close``, by their sketches.

    No link is lost: sets whose sketches differ too much for a link differ at least as much themselves.
    """
    def judge(rows):
        for a, b, m, n, left, right in rows:
            x, y = _folded([left, right])
            apart, bits = int(np.bitwise_count(x ^ y).sum()), 64 * len(x)
            may_link = (m + n - apart) * 100 >= (m + n + apart) * percent
            close = apart <= bits / 2 * (1 - math.exp(-2 * (1 - CLOSE) * (m + n) / bits))
            if may_link or close:
                yield a, b, may_link, close

    side = lambda key, size, bits: sketches.select(F.col("id").alias(key), F.col("n_shingles").alias(size), F.col("sketch").alias(bits))
    both = pairs.join(side("b", "n", "right"), "b").join(side("a", "m", "left"), "a")
    return saved(map_rows(both.select("a", "b", "m", "n", "left", "right"), judge,
                          "a BIGINT, b BIGINT, may_link BOOLEAN, close BOOLEAN"), "judged")


def _similarity(pairs: DataFrame, docs: DataFrame, classes: DataFrame, width: int) -> DataFrame:
    """Exact (a, b, shared, total, differing) of pairs of classes: sizes of intersection and union.

    ``differing`` holds the shingles that only one of the two has.

    Only texts that stand for a class in ``pairs`` are compared. They are picked by a bit map while all
    texts are scanned; what it lets through in excess finds no pair. Pairs meet as packed texts, which
    take far less room than their shingles.
    """
    needed = pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).distinct()
    bits = _marked(needed.join(classes, "set_key"))  # kept packed: every Python worker holds a copy

    def pick(rows):
        for slot, text in rows:
            if bits[slot >> 3] >> (7 - (slot & 7)) & 1:
                yield _set_key(shingles(text or "", width)), zlib.compress((text or "").encode(), 3)

    def overlap(rows):
        known = lru_cache(maxsize=16)(lambda packed: shingles(zlib.decompress(packed).decode(), width))  # pairs come sorted by one side
        for a, b, left, right in rows:
            x, y = known(left), known(right)
            differing = np.setxor1d(x, y, assume_unique=True)
            shared = (len(x) + len(y) - len(differing)) // 2
            yield a, b, shared, shared + len(differing), differing.tobytes()

    texts = saved(map_rows(docs.select(_slot("doc_id"), "text"), pick, "id BIGINT, text BINARY"), "texts").dropDuplicates(["id"])
    both = (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b")
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a"))
    schema = "a BIGINT, b BIGINT, shared BIGINT, total BIGINT, differing BINARY"
    return saved(map_rows(both.select("a", "b", "left", "right"), overlap, schema), "compared")


def _can_link(a: str, b: str, percent: int) -> Column:
    """Whether two index entries leave room for enough shared shingles from their positions on."""
    left = F.least(F.col(f"{a}.size") - F.col(f"{a}.position"), F.col(f"{b}.size") - F.col(f"{b}.position"))
    return (100 + percent) * left >= percent * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def _linked_classes(index: DataFrame, sketches: DataFrame, similarity: Callable[[DataFrame], DataFrame],
                    percent: int) -> DataFrame:
    """(node, component) of the classes that are linked to others; ``similarity`` compares pairs."""
    size, left = F.col("size"), F.col("size") - F.col("position")
    reach = F.least(F.floor(size * 100 / percent), F.floor((100 + percent) * left / percent) - size)
    lowest = _band(F.ceil(size * percent / 100), percent)
    highest = _band(F.greatest(reach, F.lit(1)), percent)
    probes = index.where(reach * 100 >= size * percent).select(
        "shingle", "id", "size", "position", F.explode(F.sequence(lowest, F.greatest(lowest, highest))).alias("band"))
    leaders = index.where("id = leader.id").select("shingle", "band", "leader")
    probes = saved(probes.join(leaders, ["shingle", "band"]), "probes")

    led = probes.select(F.struct("id", "size", "position").alias("p"), F.col("leader").alias("l"))
    first = led.where((F.col("p.id") != F.col("l.id")) & _can_link("p", "l", percent)).select(
        F.least("p.id", "l.id").alias("a"), F.greatest("p.id", "l.id").alias("b")).distinct()
    judged = _judged(first, sketches, percent)
    is_link = F.col("shared") * 100 >= F.col("total") * percent
    links = similarity(judged.where("may_link").select("a", "b")).where(is_link).select("a", "b")
    groups = connected_components(links)

    own = groups.select(F.col("node").alias("id"), F.col("component").alias("own"))
    members, open_pairs = _undecided(index, probes, judged.where("close"), own, percent)
    members = saved(members, "members")
    partners = _under_leaders(members.join(sketches.select("id", F.col("sketch").alias("bits")), "id"),
                              partial(_possible_partners, percent=percent)).distinct()
    partners = members.join(partners.select(F.col("a").alias("leader"), F.col("b").alias("id")), ["leader", "id"]).withColumns(
        {"a": F.least("leader", "id"), "b": F.greatest("leader", "id")})
    partners = saved(partners, "partners")
    open_pairs = _judged(open_pairs, sketches, percent).where("may_link").select("a", "b")
    compared = similarity(saved(open_pairs.union(partners.select("a", "b")).distinct(), "pairs"))
    led_links = _under_leaders(partners.join(compared.select("a", "b", F.col("differing").alias("bits")), ["a", "b"]),
                               partial(_joining_links, percent=percent))
    return connected_components(links.union(led_links).union(compared.where(is_link).select("a", "b")))


def _undecided(blocks: DataFrame, probes: DataFrame, close: DataFrame, own: DataFrame,
               percent: int) -> tuple[DataFrame, DataFrame]:
    """What the comparisons with leaders leave undecided: sets to compare under a leader, and single pairs.

    Undecided pairs of a block lie in different groups, so at least one of the two is not in the
    leader's group. If both are ``close`` to the leader, they meet once under that leader and their
    differences from it decide. All other pairs are returned for comparison.
    """
    sides = close.select("a", "b", "close").union(close.select("b", "a", "close"))
    group = own.select(F.col("id").alias("leader"), F.col("own").alias("led"))

    def placed(entries: DataFrame) -> DataFrame:
        """Entries with their group, the leader's group, and whether they are close to the leader."""
        return (entries.withColumn("leader", F.col("leader.id")).join(own, "id", "left").join(group, "leader", "left")
                .join(sides.select(F.col("a").alias("id"), F.col("b").alias("leader"), "close"),
                      ["id", "leader"], "left").where("id <> leader")
                .withColumns({"own": F.coalesce("own", "id"), "led": F.coalesce("led", "leader"),
                              "close": F.coalesce("close", F.lit(False))}))

    all_blocks, all_probes = saved(placed(blocks), "blocks"), saved(placed(probes), "probes")
    pairs = None
    for ours, others in (("NOT close AND own <> led", "true"), ("NOT close AND own = led", "own <> led"),
                         ("close AND own <> led", "NOT close"), ("close AND own = led", "NOT close AND own <> led")):
        met = all_probes.where(ours).alias("p").join(all_blocks.where(others).alias("q"), ["shingle", "band"]).where(
            (F.col("p.own") != F.col("q.own")) & _can_link("p", "q", percent))
        met = met.select(F.least("p.id", "q.id").alias("a"), F.greatest("p.id", "q.id").alias("b"))
        pairs = met if pairs is None else pairs.union(met)

    members = all_blocks.unionByName(all_probes).where("close").select("leader", "id", "own", "led", "size").distinct()
    return members, pairs.distinct()


def _under_leaders(members: DataFrame, compare: Callable[[int, list[tuple], list[tuple]], Iterator[tuple[int, int]]]) -> DataFrame:
    """Pairs (a, b) that ``compare`` finds among the sets that are close to the same leader.

    ``compare`` gets the leader, sets outside the leader's group and sets to compare them with, each as
    (side, outside, id, group, size, bits). The members of a leader are dealt to tiles; each pair of
    tiles is one piece of work.
    """
    outside = F.col("own") != F.col("led")
    tiles = members.groupBy("leader").agg(
        F.count_if(outside).alias("open"), F.count("*").alias("members"),
        F.ceil(F.greatest(F.count("*") / TILE_SETS, F.sum("size") / TILE_SHINGLES)).alias("tiles")).where("open > 0 AND members > 1")
    dealt = saved(members.join(tiles, "leader").withColumn("tile", F.pmod(F.xxhash64("id"), "tiles"))
                  .withColumn("outside", outside), "dealt")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    columns = ["leader", "left", "right", "side", "outside", "id", "own", "size", "bits"]
    lefts = dealt.where("outside").withColumn("right", every).withColumns({"left": F.col("tile"), "side": F.lit(0)})
    rights = dealt.withColumn("left", every).withColumns({"right": F.col("tile"), "side": F.lit(1)})

    def join(batches):
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in part.columns), strict=True)
                                   for batch in batches for part in slices(batch))
        for (leader, i, j), work in groupby(rows, key=lambda r: r[:3]):
            work = [r[3:] for r in work]
            right = [r for r in work if r[0] == 1]
            left = [r for r in right if r[1]] if i == j else [r for r in work if r[0] == 0]
            found = list(compare(leader, left, right)) if left and right else None
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["a", "b"])

    # A tile meets itself too; its sets are then sent once.
    work = lefts.where("left <> right").select(columns).union(rights.select(columns)).repartition("leader", "left", "right")
    return saved(work.sortWithinPartitions("leader", "left", "right").mapInArrow(join, "a BIGINT, b BIGINT"), "under_leaders")


def _possible_partners(leader: int, left: list[tuple], right: list[tuple], percent: int) -> Iterator[tuple[int, int]]:
    """(leader, id) of every set that, by the sketches in ``bits``, may be linked to one of another group."""
    rows, n = left + right, len(left)
    maps = _folded([r[5] for r in rows])
    group, sizes = (np.array([r[k] for r in rows]) for k in (3, 4))
    found = np.zeros(len(rows), bool)
    for i in range(n):
        apart = np.bitwise_count(maps[n:] ^ maps[i]).sum(axis=1, dtype=np.int64)
        both = sizes[i] + sizes[n:]
        linked = ((both - apart) * 100 >= (both + apart) * percent) & (group[n:] != group[i])
        found[n:] |= linked
        found[i] |= linked.any()
    for key in {rows[i][2] for i in np.flatnonzero(found)}:
        yield leader, key


def _joining_links(leader: int, left: list[tuple], right: list[tuple], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join different groups; ``bits`` are the shingles in which a set differs from the leader.

    Two sets differ in exactly those shingles in which one of them, but not both, differs from the
    leader. Once a link joins two groups, they count as one and no second link between them is put
    out, so there are fewer links than sets.
    """
    differing = [np.frombuffer(r[5], np.uint64) for r in left + right]
    lengths = np.array([len(d) for d in differing])
    codes = np.unique(np.concatenate(differing), return_inverse=True)[1]
    ends = np.cumsum(lengths)
    right_codes = codes[ends[len(left) - 1]:]
    owners = np.repeat(np.arange(len(right)), lengths[len(left):])
    group = np.array([r[3] for r in left + right])
    sizes = np.array([r[4] for r in left + right])
    marked = np.zeros(codes.max(initial=0) + 1, bool)
    for i, row in enumerate(left):
        own = codes[ends[i] - lengths[i]:ends[i]]
        marked[own] = True
        common = np.bincount(owners[marked[right_codes]], minlength=len(right))
        marked[own] = False
        apart = lengths[i] + lengths[len(left):] - 2 * common
        both = sizes[i] + sizes[len(left):]
        linked = np.flatnonzero((both - apart) * 100 >= (both + apart) * percent)
        for j in linked[np.unique(group[len(left) + linked], return_index=True)[1]]:
            other = group[len(left) + j]
            if other != group[i]:
                yield row[2], right[j][2]
                group[group == other] = group[i]


def link_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked when their sets of ``width``-word shingles share at least ``percent``
    per cent of their union; component_id is the smallest doc_id reachable by links. Null, empty and
    blank texts have no shingles and stay alone; texts of fewer words are one shingle. Repeated rows
    are kept. A null doc_id belongs to its text's group but never names it. Columns other than
    doc_id and text are ignored.
    """
    rows = saved(_profiles(docs, width), "profiles")
    profiles = rows.where("n_shingles IS NOT NULL").select("doc_id", "n_shingles", "set_key", "sketch")
    top = rows.where("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("count").alias("count")).orderBy(
        F.desc("count"), "shingle").limit(FREQUENT).toPandas()  # bounded by FREQUENT
    frequent = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(frequent)
    frequent, counts = frequent[order], top["count"].to_numpy(np.int64)[order]
    if not len(frequent):
        frequent, counts = np.zeros(1, np.uint64), np.zeros(1, np.int64)
    classes = profiles.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))

    entries = _index(docs, width, percent, frequent, counts).repartition("shingle").withColumnRenamed("set_key", "id")
    keys = F.expr("min(id) OVER (PARTITION BY shingle)"), F.expr("max(id) OVER (PARTITION BY shingle)")
    shared = entries.withColumns({"least": keys[0], "most": keys[1]}).where("least <> most").drop("least", "most").distinct()
    # The set in which the shingle comes first leaves the most room for what others share with it.
    leader = F.min(F.struct("position", "id", "size")).over(Window.partitionBy("shingle", "band"))
    index = saved(shared.withColumn("band", _band(F.col("size"), percent)).withColumn("leader", leader), "index")

    sketches = profiles.where("n_shingles > 0").select(F.col("set_key").alias("id"), "n_shingles", "sketch").dropDuplicates(["id"])
    groups = _linked_classes(index, sketches, partial(_similarity, docs=docs, classes=classes, width=width), percent)
    grouped = classes.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    names = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(names, "component").select("set_key", "component_id")
    return profiles.join(named, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_per_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near copies: of each group of linked rows one with the smallest doc_id stays.

    Repeated rows are copies like any other. Rows without a doc_id take part by their text and stay
    if no row of their group has one. Texts without words are only copies of those with the same doc_id.
    """
    numbered = docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("row_key"))
    rows = saved(numbered, "rows")
    ids = rows.select("row_key", F.col("row.doc_id").alias("doc_id"))
    linked = link_similar(rows.select(F.col("row_key").alias("doc_id"), F.col("row.text").alias("text")), width, percent).select(
        F.col("doc_id").alias("row_key"), "component_id", (F.col("n_shingles") == 0).alias("blank"))
    named = linked.join(ids, "row_key").select(
        "row_key", "doc_id", F.when(F.col("blank") & F.col("doc_id").isNotNull(), F.col("doc_id")).alias("blank_id"),
        F.when(~F.col("blank") | F.col("doc_id").isNull(), F.col("component_id")).alias("component_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))
    kept = named.groupBy("component_id", "blank_id").agg(first.alias("first")).select("first.row_key")
    return rows.join(kept, "row_key", "left_semi").select("row.*")
