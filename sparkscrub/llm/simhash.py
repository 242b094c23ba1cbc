"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Every text gets a 64-bit fingerprint.  Distinct fingerprints are dealt out by
runs of bits that two close ones must share (with an error budget of k bits
and k + 1 runs, one run is free of errors), and within such a group a binary
trie is joined with itself: pairs of nodes are walked down together, the bits
in which they differ are added up, and a pair is dropped once it exceeds the
budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkscrub.llm.common import id_and_text
from sparkscrub.llm.components import connected_components
from sparkscrub.session import saved, ship_package

BITS = 64

#: A group of fingerprints above twice this size is cut into chunks of about
#: this size, and every pair of chunks is joined on its own.
CHUNK = 400

#: Node pairs that a trie walk expands at once.
FRONTIER = 200_000


def fingerprint(text: str, words_per_shingle: int, seed: int = 42) -> int:
    """SimHash of ``text``: a bit is set if it is in over half of the XXH64
    hashes of the text's word shingles, repeats included.  A-Z are lowered;
    words end at ASCII white space.  A text of fewer words is one shingle, one
    without words has fingerprint zero."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return 0
    n = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), "<u8", len(words) - n + 1)
    counts = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words_per_shingle: int) -> DataFrame:
    """``id`` and ``fp`` (the fingerprint's 64 bits as a signed long) of every row."""
    ship_package(docs.sparkSession)
    rows = id_and_text(docs, id_col, text_col)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), words_per_shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "fp": pa.array(fps.view(np.int64))})

    return rows.mapInArrow(hashed, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


def trie_pairs(fps: np.ndarray, groups: np.ndarray, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i < j) of one group whose fingerprints differ in at most
    ``budget`` bits.

    ``fps`` are sorted, unsigned and distinct within each group; ``groups``
    holds each group's first index and the end of the last.  A trie node is a
    range of a group's sorted fingerprints that share their first bits."""
    ones = np.zeros((BITS + 1, len(fps) + 1), np.int32)  # set bits before each index
    for bit in range(BITS):
        np.cumsum((fps >> np.uint64(BITS - 1 - bit)) & np.uint64(1), out=ones[bit, 1:])
    lo, hi = groups[:-1], groups[1:]
    # A pair of nodes: ranges a and b, bits that differ so far, bits walked.
    stack = [(0, np.stack([lo, hi, lo, hi, np.zeros_like(lo)]))]
    while stack:
        bit, pairs = stack.pop()
        a, b = pairs[1] - pairs[0], pairs[3] - pairs[2]
        same = pairs[0] == pairs[2]
        single = (a == 1) & (b == 1)
        leaves = pairs[:, single & ~same]
        close = np.bitwise_count(fps[leaves[0]] ^ fps[leaves[2]]) <= budget
        if close.any():
            yield leaves[0, close], leaves[2, close]
        pairs = pairs[:, ~single & (a > 0) & (b > 0)]
        if not pairs.shape[1]:
            continue
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        a0, a2, b0, b2, errors = pairs
        a1 = a2 - (ones[bit, a2] - ones[bit, a0])
        b1 = b2 - (ones[bit, b2] - ones[bit, b0])
        below = [np.stack([a0, a1, b0, b1, errors]), np.stack([a1, a2, b1, b2, errors])]
        open_ = errors < budget
        below.append(np.stack([a0, a1, b1, b2, errors + 1])[:, open_])
        other = open_ & (a0 != b0)  # the mirror image, for two different nodes
        below.append(np.stack([a1, a2, b0, b1, errors + 1])[:, other])
        below = np.concatenate(below, axis=1)
        stack.append((bit + 1, below[:, (below[1] > below[0]) & (below[3] > below[2])]))


def _stars(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` items, the smallest item that ``pairs`` connect it to."""
    root = np.arange(n)
    for a, b in pairs:
        while True:
            ra, rb = root[a], root[b]
            if (ra == rb).all():
                break
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (root[root] != root).any():
                root = root[root]
    return root


def _shared_runs(count: int, budget: int) -> list[int]:
    """Bit masks of which two fingerprints within ``budget`` bits share at
    least one, with more bits a mask the more fingerprints there are, so that
    groups stay small at any size."""
    free = 1 if count < 1 << 21 else 2 if count < 1 << 29 else 3
    edges = np.linspace(0, BITS, budget + free + 1).astype(int)
    runs = [(1 << int(e)) - (1 << int(s)) for s, e in zip(edges, edges[1:])]
    return [sum(c) for c in combinations(runs, free)]


def close_links(fps: DataFrame, budget: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints of ``fps`` (distinct,
    column ``fp``) which differ in at most ``budget`` bits, directly or through
    other links: within a group, each is linked to the smallest it reaches."""
    ship_package(fps.sparkSession)
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in _shared_runs(fps.count(), budget)]
    keys = fps.select("fp", F.posexplode(F.array(*(F.col("fp").bitwiseAND(F.lit(m)) for m in masks))).alias("run", "bits"))
    sizes = keys.groupBy("run", "bits").count().where("count > 1")
    sizes = saved(sizes.selectExpr("run", "bits", f"if(count > {2 * CHUNK}, ceil(count / {CHUNK}), 1) chunks"), "group_sizes")
    plain = keys.join(sizes.where("chunks = 1").select("run", "bits"), ["run", "bits"], "left_semi")
    dealt = keys.join(sizes.where("chunks > 1"), ["run", "bits"]).withColumn("mine", F.expr("pmod(xxhash64(fp), chunks)"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, chunks - 1)")))
    parts = plain.selectExpr("fp", "xxhash64(run, bits) part").unionAll(
        dealt.selectExpr("fp", "xxhash64(run, bits, least(mine, other), greatest(mine, other)) part")
    )
    parts = parts.repartition("part").sortWithinPartitions("part", "fp")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_part, rest_fp = np.empty(0, np.int64), np.empty(0, np.uint64)

        def linked(part: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
            order = np.lexsort((fp, part))
            part, fp = part[order], fp[order]
            first = np.r_[True, (part[1:] != part[:-1]) | (fp[1:] != fp[:-1])][: len(part)]
            part, fp = part[first], fp[first]
            starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else np.empty(0, np.int64)
            root = _stars(len(fp), trie_pairs(fp, np.r_[starts, len(part)].astype(np.int64), budget)) if len(part) else np.empty(0, np.int64)
            moved = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_pydict({"a": pa.array(fp[moved].view(np.int64)), "b": pa.array(fp[root[moved]].view(np.int64))})

        for batch in batches:
            part = np.r_[rest_part, batch.column("part").to_numpy()]
            fp = np.r_[rest_fp, batch.column("fp").to_numpy().view(np.uint64)]
            last = int(np.searchsorted(part, part[-1])) if len(part) else 0
            yield linked(part[:last], fp[:last])
            rest_part, rest_fp = part[last:], fp[last:]
        yield linked(rest_part, rest_fp)

    return parts.select("part", "fp").mapInArrow(join, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 4, budget: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``budget``
    differing bits, directly or through other documents.

    Returns a row per row of ``docs``: the id column, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id reachable, its own included.
    NULL texts count as empty; texts without words share fingerprint zero and
    are linked like any others.  Rows with a NULL id are fingerprinted and
    grouped; a component without any other id has a NULL ``component_id``."""
    rows = saved(fingerprints(docs, id_col, text_col, words_per_shingle), "fingerprints")
    nodes = saved(rows.groupBy("fp").agg(F.min("id").alias("first")), "distinct_fingerprints")
    roots = connected_components(close_links(nodes.select("fp"), budget))
    nodes = nodes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    firsts = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = saved(nodes.join(firsts, "root").select("fp", "component_id"), "components")
    return rows.join(groups, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
