"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints within ``distance`` bits are found by the generalised pigeonhole principle
(Qin et al., "GPH: similarity search in Hamming space", 2018): the 64 bits are split into
groups with thresholds that add up to ``distance - groups + 1``; two fingerprints that close
must agree within its threshold in at least one group. Correlated bits go into one group, and
thresholds are chosen by dynamic programming on the comparisons and keys that the bits'
statistics over all fingerprints let expect. A threshold of t is met by leaving out each
choice of t bits, so equal keys bring candidates together, which are then verified.

Documents with equal fingerprints are one node from the start. Within a key, fingerprints are
chained to the first of their chain instead of being listed pairwise.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflow.llm.common import dealt_out, documents, stored, task_count, text_hash
from docflow.llm.components import connected_components

BITS = 64
SHINGLE_WORDS = 4
DISTANCE = 4
SEED = 42
# One key costs about as much as this many comparisons.
_KEY_COST = 1000
# Keys with more fingerprints are compared block by block.
BLOCK = 50_000


def fingerprint(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text as a signed number: a bit is set if it is set in over half of
    the hashes of the shingles. A text without words has fingerprint 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), SEED)
                       for i in range(max(len(words) - shingle + 1, 1))], dtype=">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS, hashed: bool = False) -> DataFrame:
    """``doc_id, fingerprint`` of every row, and ``text_hash`` if ``hashed``."""
    more = ["text_hash"] if hashed else []

    def run(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            yield pa.record_batch([batch.column(0), pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64()), *batch.columns[2:]],
                                  names=["doc_id", "fingerprint", *more])
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *[text_hash().alias(c) for c in more])
            .mapInArrow(run, ", ".join(f"{c} long" for c in ["doc_id", "fingerprint", *more])))


def _bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have both of two bits set (64 x 64)."""
    def run(batches):
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(">i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
            total += bits.T @ bits
            n += len(values)
        yield pa.record_batch([pa.array(np.arange(-1, BITS * BITS)), pa.array(np.r_[n, total.ravel()].astype(np.int64))], names=["at", "n"])
    sums = {r["at"]: r["n"] for r in prints.select("fingerprint").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()}
    return sums.get(-1, 0), np.array([sums.get(i, 0) for i in range(BITS * BITS)], dtype=float).reshape(BITS, BITS)


def _grouped_bits(n: int, together: np.ndarray, groups: int) -> list[list[int]]:
    """Bits in groups of even size, each grown by the bit most correlated with it."""
    share = np.diag(together) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    strength = np.abs((together / n - np.outer(share, share)) / np.outer(spread, spread))
    left, result = set(range(BITS)), []
    for size in (len(part) for part in np.array_split(range(BITS), groups)):
        group: list[int] = []
        while len(group) < size:
            among = group or sorted(left)
            group.append(max(sorted(left), key=lambda b: strength[b, among].sum()))
            left.discard(group[-1])
        result.append(group)
    return result


def _thresholds(n: int, agree: np.ndarray, grouped: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds, one for each group (-1: not searched), that sum to what is needed."""
    best = {0: (0.0, [])}
    for group in grouped:
        ways = np.array([1.0])
        for bit in group:  # coefficient t: chance of equal keys, summed over the choices of t left-out bits
            ways = np.convolve(ways, [agree[bit], 1.0])
        cost = {-1: 0.0} | {t: n * n / 2 * ways[t] + n * comb(len(group), t) * _KEY_COST for t in range(min(distance, 3, len(group)) + 1)}
        following: dict[int, tuple[float, list[int]]] = {}
        for total, (spent, chosen) in best.items():
            for t, more in cost.items():
                if (spent + more, [*chosen, t]) < following.get(total + t, (float("inf"), [])):
                    following[total + t] = (spent + more, [*chosen, t])
        best = following
    return best.get(distance - len(grouped) + 1, (float("inf"), []))


def probe_masks(n: int, together: np.ndarray, distance: int) -> list[int]:
    """Bit masks (signed numbers): fingerprints within ``distance`` agree under at least one."""
    n = max(n, 1)
    share = np.diag(together) / n
    plans = []
    for groups in range(1, min(2 * distance + 2, 12)):
        grouped = _grouped_bits(n, together, groups)
        plans.append((*_thresholds(n, share ** 2 + (1 - share) ** 2, grouped, distance), grouped))
    _, chosen, grouped = min(plans, key=lambda p: p[0])
    masks = []
    for t, group in zip(chosen, grouped):
        for left_out in combinations(group, t) if t >= 0 else ():
            mask = sum(1 << (BITS - 1 - b) for b in group if b not in left_out)
            masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def _chains(keys: np.ndarray, prints: np.ndarray, distance: int):
    """Links ``(first, other)`` that connect what is within ``distance`` under one key."""
    order = np.argsort(keys, kind="stable")
    keys, prints = keys[order], prints[order]
    edges = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
    for i in np.flatnonzero(np.diff(edges) > 1):
        left = np.unique(prints[edges[i]:edges[i + 1]]).view(np.uint64)
        while len(left) > 1:
            first, left = left[0], left[1:]
            reached = [first]
            while reached and len(left):
                near = np.bitwise_count(left ^ reached.pop()) <= distance
                if near.any():
                    found = left[near]
                    yield first.astype(np.int64), found.view(np.int64)
                    reached.extend(found)
                    left = left[~near]


def close_fingerprints(prints: DataFrame, distance: int = DISTANCE, block: int = BLOCK) -> DataFrame:
    """``a, b``: links between distinct fingerprints that connect all those within ``distance``."""
    masks = probe_masks(*_bit_statistics(prints), distance)
    keys = prints.select("fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])).alias("key"))
    large = dealt_out(keys.groupBy("key").count().filter(F.col("count") > block))
    blocks = F.coalesce(F.ceil(F.col("count") / block), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64(F.lit("block"), "fingerprint"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64("key", F.least("own", other), F.greatest("own", other)))
    keys = (keys.join(large, "key", "left").withColumn("blocks", blocks).withColumn("own", own)
            .select("fingerprint", F.explode(pairs).alias("key"))
            .withColumn("shard", F.pmod("key", F.lit(4 * task_count(prints.sparkSession)))))

    def run(table: pa.Table) -> pa.Table:
        found = list(_chains(table["key"].to_numpy(), table["fingerprint"].to_numpy(), distance))
        firsts = np.concatenate([np.full(len(f), a, np.int64) for a, f in found] or [np.empty(0, np.int64)])
        return pa.table({"a": firsts, "b": np.concatenate([f for _, f in found] or [firsts])})
    return keys.groupBy("shard").applyInArrow(run, "a long, b long")


def _rooted(nodes: DataFrame, distance: int) -> DataFrame:
    """``fingerprint, first, root``: the component of every distinct fingerprint."""
    roots = connected_components(close_fingerprints(nodes, distance))
    return (nodes.join(roots, nodes["fingerprint"] == roots["node"], "left")
            .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))


def group_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id``, one row per row of ``docs``.

    ``component_id`` is the smallest id reachable through fingerprints that differ in
    ``distance`` bits or fewer. Null and empty texts have fingerprint zero and are linked like
    any other; a component in which all ids are null has a null id."""
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "nodes")
    nodes = _rooted(nodes, distance)
    smallest = dealt_out(nodes.groupBy("root").agg(F.min("first").alias("component_id")))
    named = nodes.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def distinct_documents(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """One row of ``docs`` per group of near-duplicates: the one with the smallest id, among those
    with equal ids the one with the smallest hash of its text. A row without an id is kept only if
    its whole group has none."""
    prints = stored(fingerprints(docs, shingle, hashed=True), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    nodes = _rooted(stored(prints.groupBy("fingerprint").agg(first.alias("first")), "nodes"), distance)
    kept = nodes.groupBy("root").agg(F.min("first").alias("first")).select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash"))
    # Rows equal in id and text are in one group, and one of them is enough.
    return (docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]) & (text_hash(docs["text"]) == kept["kept_hash"]), "left_semi")
            .dropDuplicates(["doc_id", "text"]))


def document_near_duplicates(spark, folder: str) -> DataFrame:
    """Groups of near-duplicates among all documents in ``folder``."""
    return group_near_duplicates(documents(spark, folder))
