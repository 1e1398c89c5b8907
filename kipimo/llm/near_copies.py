"""Groups of near-copies: an exact similarity join on sets of word shingles.

Two texts are linked if their sets of five-word shingles have a Jaccard
similarity of at least 0.75. The join never compares all texts:

1. Sets of similar size share a universe partition, which hashes shingles into
   segments. Linked sets differ in at most a seventh of their summed sizes, so
   most segments must be equal. Each set is indexed by just enough of them,
   those with the rarest shingles first, that two linked sets must meet. Very
   small sets are one segment, indexed with all its one-deletion neighbours.
2. Entries with the same sets are one group. Groups that begin with the same set
   go to one task. A first pass gets only short profiles of the sets and drops from
   each group the sets that no other one there can be linked to. The second gets
   each remaining set once. It compares a group's sets with one of them, which
   links copies without listing their pairs, and then what is still apart. A very
   large group is cut into blocks, and each two of them meet in a task.
3. Comparisons count the common shingles exactly. Tasks give only links that join
   two groups of sets, which are followed to connected components.

Shingles are 64-bit hashes of lower-case words; a text of fewer than five words
is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kipimo.llm.spread import looked_up
from kipimo.llm.storage import stored
from kipimo.llm.words import Block, blocks, mix
from kipimo.session import ship_package

WORDS = 5
SLOTS = 1 << 20  # shingles are counted by their low bits
TEXTS_PER_BUCKET = 20_000
LEAST_BUCKETS = 48
BROADCAST_IDS = 500_000
TASK_ROWS = 400_000  # groups are dealt out so that a task gets about so many of their rows, and few sets go to several tasks
BLOCK = 10_000  # sets of one group that a task holds against as many others
SMALLEST_BAND = 6  # bands are [6, 24), [24, 96) and so on; smaller sets are one segment

_U = np.uint64
_FACTORS = mix(np.arange(101, 101 + WORDS, dtype=_U)) | _U(1)


def shingle_sets(block: Block) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text of a block."""
    h = block.hashes
    windows = np.zeros(0, _U)
    if len(h) >= WORDS:
        last = len(h) - WORDS + 1
        windows = h[:last] * _FACTORS[0]
        for k in range(1, WORDS):
            windows = windows + h[k:last + k] * _FACTORS[k]
        windows = mix(windows)
    for a, b in zip(block.first[:-1].tolist(), block.first[1:].tolist(), strict=True):
        if b - a >= WORDS:
            found = np.sort(windows[a:b - WORDS + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif b > a:
            yield mix((h[a:b] * _FACTORS[:b - a]).sum(keepdims=True) + _U(b - a))
        else:
            yield windows[:0]


def index_keys(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Keys under which a set is indexed; any two linked sets have one in common.

    ``frequent`` tells by a shingle's low bits how common it is. It orders the
    segments, so that common passages are left out where rarer ones suffice.
    """
    n, keys = len(shingles), []
    if 0 < n <= SMALLEST_BAND:  # linked sets of up to 5 and 6 shingles differ in one at most
        total = shingles.sum(keepdims=True)
        keys.append(mix(np.concatenate([total, total - shingles]) if n >= 4 else total))
    if n < SMALLEST_BAND:
        return np.concatenate(keys) if keys else shingles
    level = frequent[(shingles & _U(SLOTS - 1)).astype(np.int64)]
    band, edge = 0, SMALLEST_BAND
    while edge * 4 <= n:
        band, edge = band + 1, edge * 4
    plans = [(band, edge, n // 3)]  # as the smaller set of a pair, or with one of its own band
    if band and -(-3 * n // 4) < edge:
        plans.append((band - 1, edge // 4, (edge - 1 + n) // 7))  # as the larger set
    for band, edge, differences in plans:
        segment = shingles % _U(4 * edge)
        order = np.argsort(segment)
        segment = segment[order]
        starts = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
        key = mix(np.add.reduceat(shingles[order], starts) + (segment[starts] * _U(64) + _U(band + 1)) * _FACTORS[1])
        if len(key) <= differences:  # too few segments hold shingles: every shingle is a key too
            keys.append(mix(shingles + _FACTORS[2]))
        elif len(key) > differences + 1:
            rank = np.minimum.reduceat(level[order], starts).astype(_U) << _U(56) | key >> _U(8)
            key = key[np.argpartition(rank, differences)[:differences + 1]]
        keys.append(key)
    return np.concatenate(keys)


def profile(shingles: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls in each part of the universe, one bit for each part.

    There are two to four parts for each shingle, 64 at least. Two sets differ
    by no fewer shingles than their profiles do by bits.
    """
    parts = 1 << min(max(6, len(shingles).bit_length() + 1), 24)
    where = (shingles >> _U(40)).astype(np.int64) & (parts - 1)
    return np.packbits(np.bincount(where, minlength=parts).astype(np.uint8) & 1).tobytes()


class Profiles:
    """Profiles of sets, to be compared where one is at most twice as long as the other."""

    def __init__(self, profiles: list[bytes]):
        self.length = np.array([len(p) for p in profiles], np.int64)
        self.own, self.folded, self.rows = np.zeros(len(profiles), np.int64), np.zeros(len(profiles), np.int64), {}
        for n in np.unique(self.length).tolist():
            same, longer = np.flatnonzero(self.length == n), np.flatnonzero(self.length == 2 * n)
            rows = np.frombuffer(b"".join([profiles[i] for i in same]), _U).reshape(-1, n // 8)
            halves = np.frombuffer(b"".join([profiles[i] for i in longer]), _U).reshape(-1, 2, n // 8)
            self.own[same], self.folded[longer] = np.arange(len(same)), np.arange(len(same), len(same) + len(longer))
            self.rows[n] = np.concatenate([rows, halves[:, 0] ^ halves[:, 1]])

    def near(self, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Which pairs of sets a and b may be linked: those that differ by no more than a seventh of their sizes."""
        apart, shorter = np.zeros(len(a), np.int64), np.minimum(self.length[a], self.length[b])
        for n in np.unique(shorter).tolist():
            pairs, rows = np.flatnonzero(shorter == n), self.rows[n]
            step = max(1, (1 << 22) // n)
            for k in range(0, len(pairs), step):
                part = pairs[k:k + step]
                one, two = (rows[np.where(self.length[s[part]] == n, self.own[s[part]], self.folded[s[part]])] for s in (a, b))
                apart[part] = np.bitwise_count(one ^ two).sum(1, dtype=np.int64)
        return 7 * apart <= sizes[a] + sizes[b]


def possible_pairs(sets: np.ndarray, roots: np.ndarray, sizes: np.ndarray, profiles: Profiles,
                   firsts: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of the first sets with later ones, of different roots, that sizes and profiles allow to be linked."""
    own = sizes[sets]
    for k in range(0, firsts, 64):
        part = slice(k, min(k + 64, firsts))
        allowed = (sets[part, None] < sets) & (roots[part, None] != roots) & (
            100 * np.minimum(own[part, None], own) >= 75 * np.maximum(own[part, None], own))
        one, two = np.nonzero(allowed)
        for j in range(0, len(one), 1 << 16):
            a, b = sets[one[j:j + (1 << 16)] + k], sets[two[j:j + (1 << 16)]]
            near = profiles.near(a, b, sizes)
            yield a[near], b[near]


def _frequent(texts: DataFrame) -> np.ndarray:
    """How common shingles are in all texts: by slot, the logarithm of the number of shingles there.

    A slot is 0 if it holds no more than its share. What is common among all
    texts is common in some task, so that tasks send only slots that stand out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                found = np.concatenate([*shingle_sets(block)])
                count += np.bincount((found & _U(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
        slots = np.flatnonzero(count > 1 + 2 * count.mean())
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(count[slots])], ["slot", "n"])

    rows = texts.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    level = np.zeros(SLOTS, np.uint8)
    level[rows["slot"].to_numpy()] = np.log2(rows["n"].to_numpy()) + 1
    return level


def _indexed(texts: DataFrame, frequent: np.ndarray, buckets: int) -> DataFrame:
    """One row for each text (its number, id, set size, set hash and profile), and packed index entries by bucket."""
    sent = texts.sparkSession.sparkContext.broadcast(frequent)
    schema = "number long, id long, size long, set long, profile binary, bucket int, keys binary, owners binary"
    kinds = [pa.int64()] * 4 + [pa.binary(), pa.int32(), pa.binary(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            sets, sizes, profiles, keys, owners, known = [], [], [], [], [], set()
            for block in blocks(batch.column(1)):
                for shingles in shingle_sets(block):
                    whole = int(mix(shingles.sum(keepdims=True) + _U(len(shingles))).view(np.int64)[0])
                    if len(shingles) and whole not in known:  # equal sets are indexed once
                        known.add(whole)
                        keys.append(index_keys(shingles, sent.value))
                        owners.append((len(sets), len(keys[-1])))
                    sets.append(whole)
                    sizes.append(len(shingles))
                    profiles.append(profile(shingles))
            n = len(sets)
            none = [pa.nulls(n, k) for k in kinds[5:]]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(number, number + n)), batch.column(0), pa.array(sizes, pa.int64()),
                                              pa.array(sets, pa.int64()), pa.array(profiles, pa.binary()), *none], [c.split()[0] for c in schema.split(", ")])
            if keys:
                key = np.concatenate(keys)
                owner = np.repeat(*np.array(owners).T).astype(np.uint32)
                bucket = (key >> _U(32)) % _U(buckets)
                order = np.argsort(bucket, kind="stable")
                key, owner = (key & _U(0xFFFFFFFF)).astype(np.uint32)[order], owner[order]
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=_U))
                used = np.flatnonzero(np.diff(cuts))
                packed = [pa.array([a[cuts[i]:cuts[i + 1]].tobytes() for i in used], pa.binary()) for a in (key, owner)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), number)), *[pa.nulls(len(used), k) for k in kinds[1:5]],
                                                  pa.array(used, pa.int32()), *packed], [c.split()[0] for c in schema.split(", ")])
            number += n

    return stored(texts.mapInArrow(run, schema), "shingle-index")


def _groups(index: DataFrame) -> DataFrame:
    """Texts that share an index entry, as rows (entry, number); entries of the same texts are one, named by a hash of them."""

    def meet(group: pa.Table) -> pa.Table:
        key = np.concatenate([np.frombuffer(k.as_py(), np.uint32) for k in group["keys"]])
        owners = [np.frombuffer(o.as_py(), np.uint32) for o in group["owners"]]
        text = np.concatenate([o + n for o, n in zip(owners, group["number"].to_numpy(), strict=True)]).astype(np.int64)
        order = np.argsort(key, kind="stable")
        key, text = key[order], text[order]
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        members = np.diff(np.append(starts, len(key)))
        name = mix(np.add.reduceat(mix(text.astype(_U) + _U(1)), starts) + members.astype(_U))
        _, first = np.unique(name, return_index=True)
        kept = np.zeros(len(starts), bool)
        kept[first] = members[first] > 1
        rows = np.repeat(kept, members)
        return pa.table({"entry": np.repeat(name, members)[rows].view(np.int64), "number": text[rows]})

    return index.where("bucket is not null").select("bucket", "number", "keys", "owners").groupBy("bucket").applyInArrow(
        meet, "entry long, number long").distinct()


def _dealt(members: DataFrame) -> DataFrame:
    """Rows (entry, set) with the task, ``part``, that compares them."""
    entries = members.groupBy("entry").agg(F.count("*").alias("n"), F.min("set").alias("lead")).where("n > 1")
    entries = stored(entries.withColumn("blocks", F.ceil(F.col("n") / BLOCK)), "entries")
    # A group that begins with a set of earlier groups goes with the first of them, so that their sets are sent once.
    earliest = members.join(entries, "entry").groupBy(F.col("set").alias("lead")).agg(F.min("lead").alias("earliest"))
    entries = entries.join(earliest, "lead").select("entry", "n", "blocks", F.col("earliest").alias("lead"))
    leads = entries.groupBy("lead").agg(F.ceil(F.sum("n") / TASK_ROWS).alias("shares"))
    entries = entries.join(leads, "lead").select("entry", "lead", "blocks", F.pmod(F.xxhash64("entry"), "shares").alias("share"))
    parts = max(LEAST_BUCKETS, members.count() // TASK_ROWS)
    block = F.pmod(F.xxhash64("set"), "blocks")
    meeting = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("low"), F.greatest("block", other).alias("high")))
    return members.join(entries, "entry").withColumn("block", block).withColumn("pair", F.explode(meeting)).select(
        F.pmod(F.xxhash64("lead", "share", "pair"), F.lit(parts)).alias("part"), "entry", "set")


def _contents(members: DataFrame, texts: DataFrame, sets: DataFrame) -> DataFrame:
    """The shingles of all sets that have others to be compared with."""
    ids = stored(sets.groupBy("set").agg(F.min("id").alias("id")).join(members.select("set").distinct(), "set").select("id"), "compared-texts")
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                found = list(shingle_sets(block))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(mix(s.sum(keepdims=True) + _U(len(s))).view(np.int64)[0]) for s in found], pa.int64()),
                     pa.array([s.tobytes() for s in found], pa.binary())], ["set", "shingles"])

    return texts.join(ids, "id", "left_semi").select("id", "text").mapInArrow(hashed, "set long, shingles binary")


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets of shingles have a Jaccard similarity of 0.75 or more."""
    both = np.sort(np.concatenate([a, b]))
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= 75 * (len(a) + len(b) - common)


def link_groups(groups: list[np.ndarray], shingles: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all sets that a chain of links within the groups connects; sets are given by their places."""
    sizes, profiles = np.array([len(s) for s in shingles]), Profiles([profile(s) for s in shingles])
    root, links, apart = np.arange(len(shingles)), [], set()

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return int(i)

    for group in groups:
        for firsts in (1, len(group)):  # all with the first one, then all that are still apart
            roots = np.array([find(i) for i in group.tolist()])
            if (roots == roots[0]).all():
                break
            for some, others in possible_pairs(group, roots, sizes, profiles, firsts):
                for a, b in zip(some.tolist(), others.tolist(), strict=True):
                    if find(a) == find(b) or (a, b) in apart:
                        continue
                    if linked(shingles[a], shingles[b]):
                        links.append((a, b))
                        root[find(b)] = find(a)
                    else:
                        apart.add((a, b))
    return links


def with_partner(group: np.ndarray, sizes: np.ndarray, profiles: Profiles) -> np.ndarray:
    """Which sets of a group have another one there that sizes and profiles allow to be linked."""
    own, found, every = sizes[group], np.zeros(len(group), bool), np.arange(len(group))

    def mark(some: np.ndarray) -> None:
        similar = 100 * np.minimum(own[some, None], own) >= 75 * np.maximum(own[some, None], own)
        one, two = np.nonzero(similar & (some[:, None] != every))
        for j in range(0, len(one), 1 << 16):
            a, b = some[one[j:j + (1 << 16)]], two[j:j + (1 << 16)]
            near = profiles.near(group[a], group[b], sizes)
            found[a[near]] = found[b[near]] = True

    mark(every[:1])  # copies are found here, all at once
    rest = np.flatnonzero(~found)
    for k in range(0, len(rest), 64):
        some = rest[k:k + 64]
        mark(some[~found[some]])
    return found


def _by_task(dealt: DataFrame, values: DataFrame, schema: str, work) -> DataFrame:
    """What ``work`` makes of each task's groups and of the values of its sets, which it gets once.

    It is called with the places of each group's sets, the groups' entries, the
    sets and their values.
    """
    column = values.columns[-1]

    def run(rows: pa.Table, known: pa.Table) -> pa.Table:
        sets, first = np.unique(known["known"].to_numpy(), return_index=True)
        entry, member = rows["entry"].to_numpy(), rows["set"].to_numpy()
        there = np.isin(member, sets)
        entry, place = entry[there], np.searchsorted(sets, member[there])
        order = np.lexsort((place, entry))
        entry, place = entry[order], place[order]
        cuts = np.flatnonzero(np.diff(entry)) + 1
        names = entry[np.concatenate([[0], cuts])] if len(entry) else entry
        return work(np.split(place, cuts), names, sets, known[column].take(pa.array(first)).to_pylist())

    tasks = stored(dealt.select(F.col("part").alias("task"), F.col("set").alias("known")).distinct(), "tasks-of-sets")
    tasks = F.broadcast(tasks) if tasks.count() <= BROADCAST_IDS else tasks
    sent = values.join(tasks, F.col("set") == F.col("known")).select("task", "known", column)
    return dealt.groupBy("part").cogroup(sent.groupBy("task")).applyInArrow(run, schema)


def _possible(dealt: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows (part, entry, set) without the sets that can't be linked to another one of their group."""

    def keep(groups, names, sets, values) -> pa.Table:
        profiles = Profiles([v["profile"] for v in values])
        sizes = np.array([v["size"] for v in values], np.int64)
        kept = [g[with_partner(g, sizes, profiles)] if len(g) > 1 else g[:0] for g in groups]
        return pa.table({"entry": np.repeat(names, [len(k) for k in kept]), "set": sets[np.concatenate([*kept, np.zeros(0, np.int64)]).astype(np.int64)]})

    values = sets.groupBy("set").agg(F.first(F.struct("size", "profile")).alias("described"))
    return stored(_by_task(dealt, values, "entry long, set long", keep).distinct(), "possible-sets")


def _links(dealt: DataFrame, contents: DataFrame) -> DataFrame:
    """Links (a, b) between sets that share an entry."""

    def compare(groups, names, sets, values) -> pa.Table:
        found = np.array(link_groups(groups, [np.frombuffer(v, _U) for v in values]), np.int64).reshape(-1, 2)
        return pa.table({"a": sets[found[:, 0]], "b": sets[found[:, 1]]})

    return stored(_by_task(dealt, contents, "a long, b long", compare), "set-links")


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): each end's ``node`` and its ``root``, the least node it reaches.

    Every round takes the least root among a node's neighbours and then the
    root's own root, so the number of rounds grows with the logarithm of the
    longest path.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root")), "roots")
    while True:
        near = both.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        best = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        up = best.select(F.col("node").alias("root"), F.col("root").alias("above"))
        new = stored(best.join(up, "root", "left").select("node", "old", F.least("root", F.coalesce("above", "root")).alias("root")), "roots")
        changed = new.where("root <> old").limit(1).count()
        roots = new.select("node", "root")
        if not changed:
            return roots


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document: its id, n_shingles and component_id.

    component_id is the smallest id that links lead to, the document's own
    included. Texts without words and null texts have no shingles and no links.
    Equal rows give equal results; a row without an id gets the component of
    its text. Other columns are not read.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    total = docs.count()
    index = _indexed(texts, _frequent(texts), max(LEAST_BUCKETS, total // TEXTS_PER_BUCKET))
    sets = index.where("bucket is null").select("number", "id", "size", "set", "profile")
    members = stored(_groups(index).join(sets.select("number", "set"), "number").select("entry", "set").distinct(), "entry-sets")
    dealt = stored(_dealt(_possible(stored(_dealt(members), "dealt-sets"), sets)), "dealt-sets")
    roots = components(_links(dealt, _contents(dealt, texts, sets)))

    sets = sets.drop("profile")
    filled = sets.where("size > 0")
    grouped = stored(filled.groupBy("set").agg(F.min("id").alias("least")).join(roots.withColumnRenamed("node", "set"), "set", "left")
                     .withColumn("root", F.coalesce("root", "set")), "rooted-sets")
    by_set = looked_up(grouped, grouped.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("set", "component_id")
    found = looked_up(filled, by_set, "set").unionByName(sets.where("size = 0").withColumn("component_id", F.lit(None).cast("long")))
    return found.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
