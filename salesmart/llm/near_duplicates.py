"""Groups of near-duplicate texts: an exact Jaccard join of word n-gram sets with prefix trees.

Every pair of texts that reaches the threshold is found.  The steps:

1. Each text becomes a set of n-gram hashes.  Equal sets form one node, so
   copies cost nothing further.
2. Two sets within the threshold differ in a bounded number of elements.  The
   hash range is split into more parts than that, so at least one part holds
   the same elements in both: sets are listed by the content of each part.
3. Within a list, sizes and coarse counts rule out most pairs.  The remaining
   ones are verified by prefix trees, in three steps: each node with one other
   of its lists, then one pair for each two components that share a list, then
   all pairs between different components.  What is connected needs no more
   comparisons, so a large group of near copies costs a few comparisons per
   member and not one per pair.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from .prefix_tree import PrefixTree
from .storage import discard, stored
from .words import mix, pieces_of, word_hashes

WORDS = 5
PERCENT = 80
BINS = 256  # coarse counts per set
BUCKET_BYTES = 64 << 20  # text whose part contents one task compares
CHUNK = 512  # members of a list that are compared in one go


def shingle_sets(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 48-bit n-gram hashes of all texts, ascending within each, and n + 1 offsets between the texts.

    A text with fewer words gives its whole word sequence as one n-gram, and one
    without words an empty set.  At most 65,536 texts.
    """
    hashes, first = word_hashes(texts)
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    total = hashes.copy()
    place = np.arange(len(hashes)) - np.repeat(first[:-1], sizes)
    left = np.repeat(sizes, sizes) - place
    for i in range(1, words):
        following = np.append(hashes[i:], np.zeros(min(i, len(hashes)), np.uint64))
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(left > i, following, np.uint64(i))
    keep = (left >= words) | (place == 0)
    keys = np.sort(owner[keep] << np.uint64(48) | mix(total[keep]) >> np.uint64(16))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    offsets = np.searchsorted(keys, np.arange(len(sizes) + 1, dtype=np.uint64) << np.uint64(48))
    if len(sizes) == 1 << 16:
        offsets[-1] = len(keys)
    return keys & np.uint64((1 << 48) - 1), offsets


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums modulo 2**64 between offsets; empty ranges give 0."""
    upto = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    return upto[offsets[1:]] - upto[offsets[:-1]]


def _nodes(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit id for the content of each set."""
    return mix(_sums(mix(sets + np.uint64(1)), offsets) + np.diff(offsets).astype(np.uint64)).view(np.int64)


@functools.lru_cache(maxsize=None)
def size_levels(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First size of each level, its number of parts, and the empty parts that a set may have there.

    A set within the threshold of another is in the same level or a
    neighbouring one.  For two sets of which the larger is in a level, the
    number of parts exceeds the elements in which they can differ.
    """
    firsts = [1, 2]
    while firsts[-1] < 1 << 40:
        firsts.append(max(firsts[-1] + 1, 100 * (firsts[-1] - 1) // percent + 1))
    parts, spare = [], []
    for i, most in enumerate(x - 1 for x in firsts[1:]):
        total = 2 * most
        differ = total - 2 * (percent * total / (100 + percent))
        differ, least = int(differ + 1e-9), firsts[max(0, i - 1)]
        n = differ + 1
        while n < 4 * least and n - (empty := n * math.exp(-least / n)) - 1.5 * math.sqrt(empty) < differ + 1:
            n += max(1, n // 100)
        parts.append(n)
        spare.append(n - differ - 1)
    return np.array(firsts[:-1]), np.array(parts, np.uint64), np.array(spare)


def part_signatures(sets: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the content of every part of each set, and the set that each belongs to.

    Each set is split as its own level and as the next one ask for.  Empty parts
    count only for sets with more of them than the level expects.
    """
    firsts, parts, spare = size_levels(percent)
    sizes = np.diff(offsets)
    level = np.searchsorted(firsts, np.maximum(sizes, 1), "right") - 1
    owner = np.repeat(np.arange(len(sizes)), sizes)
    content = mix(sets + np.uint64(7))
    signatures, owners = [], []
    for step in (0, 1):
        n = parts[level + step]
        part = (sets >> np.uint64(16)) * n[owner] >> np.uint64(32)
        new = np.append(True, (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])) if len(sets) else np.zeros(0, bool)
        at = np.flatnonzero(new)
        salt = (level[owner[at]] + step).astype(np.uint64) << np.uint64(40) | part[at]
        signatures.append(mix(_sums(content, np.append(at, len(sets))) + mix(salt)))
        owners.append(owner[at])
        filled = np.bincount(owner[at], minlength=len(sizes))
        for i in np.flatnonzero((n.astype(np.int64) - filled > spare[level + step]) & (sizes > 0)):
            empty = np.setdiff1d(np.arange(n[i], dtype=np.uint64), part[offsets[i] : offsets[i + 1]])
            signatures.append(mix(mix(np.uint64(int(level[i]) + step) << np.uint64(40) | empty)))
            owners.append(np.full(len(empty), i))
    return np.concatenate(signatures), np.concatenate(owners)


def _table(names: list[str], *columns) -> pa.RecordBatch:
    return pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pieces_of(batch)


def _profiles(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n (set size), node and coarse counts of every document."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            sets, offsets = shingle_sets(batch["text"], words)
            owner = np.repeat(np.arange(len(batch)), np.diff(offsets))
            counts = np.bincount(owner * BINS + (sets & np.uint64(BINS - 1)).astype(np.int64), minlength=len(batch) * BINS)
            counts = np.minimum(counts, 255).astype(np.uint8).reshape(-1, BINS)
            counts = pa.array([row.tobytes() for row in counts], pa.binary())
            yield _table(["doc_id", "n", "node", "counts"], batch["doc_id"], np.diff(offsets), _nodes(sets, offsets), counts)

    return docs.mapInArrow(profile, "doc_id long, n long, node long, counts binary")


def _lists(docs: DataFrame, words: int, percent: int, buckets: int) -> DataFrame:
    """list_id and node: the nodes that have some part in common, each distinct list once."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            sets, offsets = shingle_sets(batch["text"], words)
            signatures, owners = part_signatures(sets, offsets, percent)
            bucket = (signatures >> np.uint64(40)) % np.uint64(buckets)
            order = np.argsort(bucket.astype(np.uint16) if buckets <= 1 << 16 else bucket, kind="stable")
            signatures, owners = signatures[order], owners[order].astype(np.uint16)
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            used = np.flatnonzero(np.diff(ends))
            nodes = _nodes(sets, offsets).tobytes()
            for some in np.array_split(used, len(used) // 64 + 1):
                pick = lambda values: pa.array([values[ends[b] : ends[b + 1]].tobytes() for b in some], pa.binary())
                yield _table(["bucket", "signatures", "owners", "nodes"], some, pick(signatures), pick(owners), pa.array([nodes] * len(some), pa.binary()))

    def match(table: pa.Table) -> pa.Table:
        signatures = np.frombuffer(b"".join(table["signatures"].to_pylist()), np.uint64)
        ordered = np.sort(signatures)
        repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        del ordered
        at = np.minimum(np.searchsorted(repeated, signatures), max(len(repeated) - 1, 0))
        hit = repeated[at] == signatures if len(repeated) else np.zeros(len(signatures), bool)
        nodes = np.concatenate([
            np.frombuffer(n, np.int64)[np.frombuffer(o, np.uint16)]
            for n, o in zip(table["nodes"].to_pylist(), table["owners"].to_pylist())
        ])
        at, nodes = at[hit], nodes[hit]
        order = np.lexsort((nodes, at))
        at, nodes = at[order], nodes[order]
        new = np.append(True, (at[1:] != at[:-1]) | (nodes[1:] != nodes[:-1])) if len(at) else np.zeros(0, bool)
        at, nodes = at[new], nodes[new]
        offsets = np.append(np.flatnonzero(np.diff(at, prepend=-1)), len(at))
        ids = mix(_sums(mix(nodes.view(np.uint64)), offsets)).view(np.int64)
        _, once = np.unique(ids, return_index=True)
        keep = np.zeros(len(ids), bool)
        keep[once] = True
        keep &= np.diff(offsets) > 1
        every = np.repeat(keep, np.diff(offsets))
        return pa.table({"list_id": np.repeat(ids, np.diff(offsets))[every], "node": nodes[every]})

    posted = docs.select("text").mapInArrow(post, "bucket long, signatures binary, owners binary, nodes binary")
    return posted.groupBy("bucket").applyInArrow(match, "list_id long, node long").distinct()


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key from sorted batches."""
    held: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        columns = [table[k].to_numpy() for k in keys]
        new = np.zeros(len(table), bool)
        for column in columns:
            new[1:] |= column[1:] != column[:-1]
        if held and len(table):
            new[0] = any(held[-1][k][-1].as_py() != c[0] for k, c in zip(keys, columns))
        cuts = [0, *np.flatnonzero(new).tolist(), len(table)]
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if i and held:
                yield pa.concat_tables(held)
                held = []
            if b > a:
                held.append(table.slice(a, b - a))
    if held:
        yield pa.concat_tables(held)


def _candidates(lists: DataFrame, nodes: DataFrame, percent: int, step: str) -> DataFrame:
    """Pairs a < b of one list that may reach the threshold and lie in different components.

    Step ``one`` gives each node one partner at most in each list, and ``some``
    gives each two components one pair in each task.  Lists with pairs that
    ``some`` held back come as rows with only their list_id; ``all`` gives every
    pair.  Long lists are compared chunk by chunk: with the first chunk in step
    ``one``, otherwise each with each.
    """
    chunks = lists.groupBy("list_id").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("node"), "chunks").cast("int")
    others = F.sequence(F.lit(0), F.col("chunks") - 1)
    if step == "one":
        others = F.when(own == 0, others).otherwise(F.array(F.lit(0)))
    blocks = (
        lists.join(chunks, "list_id")
        .withColumn("own", own)
        .withColumn("other", F.explode(others))
        .select("list_id", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "node")
        .join(nodes, "node")
        .repartition("list_id", "x", "y")
        .sortWithinPartitions("list_id", "x", "y", "node")
    )

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: set[tuple] = set()
        joined: set[tuple] = set()
        for run in _runs(batches, ["list_id", "x", "y"]):
            ids, n, component = (run[c].to_numpy() for c in ("node", "n", "component"))
            counts = np.frombuffer(b"".join(run["counts"].to_pylist()), np.uint8).reshape(-1, BINS).astype(np.int16)
            for i in range(1, len(ids)):
                near = np.flatnonzero((component[:i] != component[i]) & (100 * np.minimum(n[:i], n[i]) >= percent * np.maximum(n[:i], n[i])))
                if len(near):
                    differ = np.abs(counts[near] - counts[i]).sum(1)
                    near = near[(100 + percent) * differ <= (100 - percent) * (n[near] + n[i])]
                for j in near[:1] if step == "one" else near:
                    if step == "some":
                        both = (component[j], component[i]) if component[j] < component[i] else (component[i], component[j])
                        if both in joined:
                            found.add((None, None, run["list_id"][0].as_py()))
                            continue
                        joined.add(both)
                    found.add((int(ids[j]), int(ids[i]), None))
            if len(found) > 100_000:
                yield _pairs(found)
                found = set()
        if found:
            yield _pairs(found)

    return blocks.mapInArrow(pair, "a long, b long, list_id long").distinct()


def _pairs(found: set[tuple]) -> pa.RecordBatch:
    return _table(["a", "b", "list_id"], *(pa.array(c, pa.int64()) for c in zip(*found)))


FILTER_BITS = 1 << 23


def _sets_of(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """node and set of the wanted documents (doc_id), and of a few others.

    A bitmap of fixed size picks the documents while they are read, so that
    texts need no shuffle.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    cells = wanted.select(bit.alias("bit")).groupBy(F.expr("bit >> 5").alias("cell")).agg(F.expr("bit_or(1L << int(bit % 32))").alias("bits"))
    bitmap = np.zeros(FILTER_BITS // 32, np.int64)
    for row in cells.collect():
        bitmap[row.cell] = row.bits

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch["bit"].to_numpy()
            batch = batch.filter(pa.array(bitmap[bits >> 5] >> (bits & 31) & 1 == 1))
            for piece in pieces_of(batch) if len(batch) else ():
                sets, offsets = shingle_sets(piece["text"], words)
                raw = pa.array([sets[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary())
                yield _table(["doc_id", "node", "set"], piece["doc_id"], _nodes(sets, offsets), raw)

    found = docs.select("doc_id", "text", bit.alias("bit")).mapInArrow(read, "doc_id long, node long, set binary")
    return found.join(wanted, "doc_id", "left_semi").select("node", "set").dropDuplicates(["node"])


def _verified(docs: DataFrame, pairs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs that reach the threshold, stored.  All partners of a node are put into one tree, or a few."""
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    sets = stored(_sets_of(docs, nodes.join(ends, "node", "left_semi").select("doc_id"), words), "ngram-sets")
    trees = pairs.groupBy("a").agg(F.ceil(F.count("*") / CHUNK).alias("trees"))
    pairs = pairs.join(trees, "a").select("a", F.pmod(F.xxhash64("b"), "trees").alias("tree"), "b")
    partners = pairs.join(sets, pairs.b == sets.node).select("a", "tree", "b", "set")
    probes = pairs.select("a", "tree").distinct().join(sets, F.col("a") == sets.node).select("a", "tree", F.col("a").alias("b"), "set")
    rows = partners.union(probes).repartition("a", "tree").sortWithinPartitions("a", "tree")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, ["a", "tree"]):
            a, b = run["a"][0].as_py(), run["b"].to_pylist()
            sets = [np.frombuffer(s, np.uint64) for s in run["set"].to_pylist()]
            probe = sets.pop(b.index(a))
            b.remove(a)
            linked = [b[i] for i in PrefixTree(sets).similar(probe, percent)]
            if linked:
                yield _table(["a", "b"], [a] * len(linked), linked)

    found = stored(rows.mapInArrow(verify, "a long, b long"), "ngram-links")
    discard(sets)
    return found


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    Documents link when the Jaccard similarity of their sets of word n-grams is
    at least ``percent`` / 100; ``component_id`` is the smallest doc_id that links
    reach.  Texts that are null or without words link with nothing.  Words are
    compared without the case of A-Z, by 48-bit hashes of their n-grams.
    Repeated rows and other columns do no harm.  A row without doc_id links with
    nothing; it takes the group of an equal text, or else a null component_id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = stored(_profiles(docs, words), "ngram-profiles")
    docs = docs.where("doc_id is not null")
    nodes = profiles.where("n > 0 and doc_id is not null").groupBy("node").agg(F.min(F.struct("doc_id", "n", "counts")).alias("r")).select("node", "r.*")
    nodes = stored(nodes, "ngram-nodes")
    # A text's n-grams are fewer than its bytes by a factor of about six.
    size = (profiles.agg(F.sum("n")).first()[0] or 0) * 6
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = stored(_lists(docs, words, percent, max(least, size // BUCKET_BYTES)), "ngram-lists")

    # Alike sets share many lists, so most of them meet in the first or last list of each.
    ends = lists.groupBy("node").agg(F.array_distinct(F.array(F.min("list_id"), F.max("list_id"))).alias("ids"))
    links, components = [], nodes.select("node", F.col("node").alias("component"))
    for step in ("one", "some", "all"):
        some = ends.select(F.explode("ids").alias("list_id"), "node") if step == "one" else lists
        member = nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        member = stored(member, "ngram-members")
        if step != "one":
            spread = some.join(member.select("node", "component"), "node").groupBy("list_id")
            open_ = spread.agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
            some = some.join(open_.select("list_id"), "list_id", "left_semi")
        pairs = stored(_candidates(some, member, percent, step), "ngram-pairs")
        if step == "some":
            held_back = pairs.where("list_id is not null").select("list_id")
            lists, compared = stored(lists.join(held_back, "list_id", "left_semi"), "ngram-lists"), lists
            discard(compared)
        links.append(_verified(docs, pairs.where("a is not null").select("a", "b"), nodes, words, percent))
        discard(member, pairs)
        components = stored(connected_components(functools.reduce(DataFrame.union, links)), "ngram-components")
    discard(lists, *links)

    of_node = nodes.select("node", "doc_id").join(components, "node")
    least_id = of_node.groupBy("component").agg(F.min("doc_id").alias("least_id"))
    named = nodes.join(components, "node", "left").join(least_id, "component", "left").select(
        "node", F.coalesce("least_id", "doc_id").alias("component_id")
    )
    return profiles.join(named, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
