"""Near-duplicate documents by a chosen-path similarity join.

A document's set holds its distinct shingles of five words.  In each of
several trees a document goes to the node of one minwise shingle, chosen by
the tree's own random order, so two documents meet in a tree with a
probability equal to their similarity.  Nodes with many documents branch again
by further minwise shingles; small nodes compare all their documents, first by
short sketches.  Documents that look alike are gathered, and their links are
confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtables.llm.graph import components
from streamtables.llm.store import documents, map_arrow, saved
from streamtables.llm.words import mix, split_words

SHINGLE = 5
# A pair of similarity 0.75 misses every tree with a chance of about 0.3 ** 10, or 6 in a million.
TREES = 10
BRANCHES = 2
DEPTH = 3
# Nodes with more documents branch.
NODE = 256
# Pairs go on if this share of SKETCH minwise shingles agrees: five standard deviations under 0.75.
SKETCH = 64
SKETCH_SHARE = 0.48
# Shingles that one comparing task holds of a group, about; larger groups are compared block by block.
BLOCK_SHINGLES = 500_000

_RNG = np.random.Generator(np.random.PCG64(11))
_SALTS = _RNG.integers(1, 2**63, TREES * (1 + BRANCHES * (DEPTH - 1)), dtype=np.uint64)
_FACTORS = _RNG.integers(1, 2**31, SKETCH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_XORS = _RNG.integers(1, 2**32, SKETCH, dtype=np.uint32)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; a text of one to four words has one, an empty one none."""
    for words in split_words(texts, lower=True):
        grams = words.grams(SHINGLE)
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
            if end - start >= SHINGLE:
                yield np.unique(grams[start : end - SHINGLE + 1])
            elif end > start:
                whole = np.uint64(end - start)
                for h in words.hashes[start:end]:
                    whole = mix((whole ^ h)[None])[0]
                yield np.array([whole])
            else:
                yield np.zeros(0, dtype=np.uint64)


def _signatures(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Per document: size and two digests of its set, its minwise shingles for the trees, and its sketch."""
    sizes, digests, more, chosen, sketches = [], [], [], [], []
    for shingles in shingle_sets(batch["text"]):
        sizes.append(len(shingles))
        digests.append(int(mix(shingles).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else 0)
        more.append(int(mix(shingles ^ _SALTS[0]).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else 0)
        if not len(shingles):
            chosen.append([])
            sketches.append(b"")
            continue
        chosen.append([int((shingles[np.argmin((shingles ^ s) * np.uint64(0x9E3779B97F4A7C15))]).view(np.int64)) for s in _SALTS])
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(SKETCH, 2**32 - 1, dtype=np.uint32)
        for i in range(0, len(short), 4096):
            values = (short[i : i + 4096, None] ^ _XORS) * _FACTORS
            least = np.minimum(least, (values ^ (values >> np.uint32(15))).min(axis=0))
        sketches.append((least * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8).tobytes())
    columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), pa.array(more, pa.int64()), pa.array(chosen, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "h1", "h2", "chosen", "sketch"])


def _labels(alike: np.ndarray) -> np.ndarray:
    """Smallest index that each row of a symmetric boolean matrix reaches."""
    label = np.arange(len(alike))
    while True:
        least = np.where(alike, label[None, :], len(alike)).min(axis=1)
        least = np.minimum(label, least)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of the consecutive rows that share a key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1][key][-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        last = 0
        for cut in cuts.tolist():
            held.append(batch.slice(last, cut - last))
            yield pa.Table.from_batches(held)
            held, last = [], cut
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _link_batch(pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    columns = [pa.array(np.concatenate([p[i] for p in pairs]) if pairs else np.zeros(0, np.int64), pa.int64()) for i in (0, 1)]
    return pa.RecordBatch.from_arrays(columns, ["a", "b"])


def _look_alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the documents of each node whose sketches are close."""
    found = []
    for node in _runs(batches, "node"):
        if node.num_rows > 1:
            ids = node["doc_id"].to_numpy()
            sketch = np.frombuffer(b"".join(node["sketch"].to_pylist()), dtype=np.uint8).reshape(len(ids), SKETCH)
            same = np.stack([(sketch == row).sum(axis=1) for row in sketch])
            label = _labels(same >= SKETCH_SHARE * SKETCH)
            found.append((ids, ids[label]))
    yield _link_batch(found)


def _candidates(signatures: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all documents which may be near-duplicates."""
    first = F.transform(F.slice("chosen", 1, TREES), lambda x, i: F.struct(i.alias("tree"), F.xxhash64(i, x).alias("node")))
    nodes = signatures.select("doc_id", F.explode(first).alias("p")).select("doc_id", "p.*")
    leaves, links = [], []
    for depth in range(1, DEPTH + 1):
        sizes = nodes.groupBy("node").count().where("count > 1")
        nodes = nodes.join(sizes, "node")
        leaves.append(nodes.where(F.col("count") <= NODE).select("node", "doc_id"))
        nodes = nodes.where(F.col("count") > NODE).drop("count")
        if depth == DEPTH:
            # Documents that agree in every chosen shingle are taken as alike; the full sets decide.
            links.append(nodes.join(nodes.groupBy("node").agg(F.min("doc_id").alias("b")), "node").select(F.col("doc_id").alias("a"), "b"))
            break
        at = TREES * (1 + BRANCHES * (depth - 1)) + BRANCHES * F.col("tree")
        children = F.transform(F.sequence(F.lit(0), F.lit(BRANCHES - 1)), lambda i: F.xxhash64("node", i, F.get("chosen", at + i)))
        nodes = saved(nodes.join(signatures.select("doc_id", "chosen"), "doc_id").select("doc_id", "tree", F.explode(children).alias("node")), "nodes")
    gathered = leaves[0]
    for more in leaves[1:]:
        gathered = gathered.union(more)
    gathered = gathered.join(signatures.select("doc_id", "sketch"), "doc_id").repartition("node").sortWithinPartitions("node")
    return gathered.mapInArrow(_look_alike, "a long, b long").union(links[0])


def _similar(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether 100 * intersection >= percent * union, for every pair of a left and a right set."""
    shingles = np.concatenate([*left, *right])
    _, column = np.unique(shingles, return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    shared = np.bincount(column)[column] > 1
    column, row = np.unique(column[shared], return_inverse=True)[1], row[shared]
    common = np.zeros((len(left), len(right)), dtype=np.float32)
    width = 4096
    edges = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else 0) + width + 1, width))
    for i, (start, end) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        dense = np.zeros((len(left) + len(right), width), dtype=np.float32)
        dense[row[start:end], column[start:end] - i * width] = 1
        common += dense[: len(left)] @ dense[len(left) :].T
    common = common.astype(np.int64)
    sizes = np.array([len(x) for x in left])[:, None] + np.array([len(x) for x in right])[None, :]
    return 100 * common >= percent * (sizes - common)


def _confirm(percent: int):
    """Confirmed links within each block, or between the two sides of a pair of blocks."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for block in _runs(batches, "task"):
            if block.num_rows < 2:
                continue
            ids, side = block["doc_id"].to_numpy(), block["side"].to_numpy()
            sets = [np.frombuffer(x, dtype=np.uint64) for x in block["shingles"].to_pylist()]
            left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
            alone = not len(right)
            right = left if alone else right
            if not len(left):
                continue
            alike = _similar([sets[i] for i in left], [sets[i] for i in right], percent)
            if alone:
                label = _labels(alike)
                found.append((ids[left], ids[left][label]))
            else:
                whole = np.zeros((len(left) + len(right),) * 2, dtype=bool)
                whole[: len(left), len(left) :] = alike
                both = np.concatenate([left, right])
                found.append((ids[both], ids[both][_labels(whole | whole.T)]))
        yield _link_batch(found)

    return over


def _sets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sets = pa.array([x.tobytes() for x in shingle_sets(batch["text"])], pa.binary())
    yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["family"], sets], ["doc_id", "family", "shingles"])


def _confirmed(docs: DataFrame, signatures: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Links between documents of a family whose sets are similar enough.

    Each family is cut into blocks by set size.  Blocks whose sizes alone rule
    a link out are not compared.
    """
    sized = signatures.select("doc_id", "n_shingles").join(families, "doc_id")
    totals = sized.groupBy("family").agg(F.sum("n_shingles").alias("total"), F.count("*").alias("n")).where("n > 1")
    sets = saved(
        map_arrow(docs.join(sized.join(totals, "family").select("doc_id", "family"), "doc_id").select("doc_id", "family", "text"), _sets, "doc_id long, family long, shingles binary"),
        "shingle-sets",
    )
    # Sizes in steps of 4/3: only sets of the same or the next step can be similar enough.
    step = F.floor(F.log("n_shingles") / F.log(F.lit(100 / percent)) + 1e-9).cast("int")
    placed = sized.withColumn("step", step)
    steps = placed.groupBy("family", "step").agg(F.sum("n_shingles").alias("total"), F.count("*").alias("n"))
    steps = steps.withColumn("parts", F.greatest(F.ceil(F.col("total") / BLOCK_SHINGLES), F.ceil(F.col("n") / 512)).cast("int"))
    block = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    blocks = steps.select("family", "step", block)
    other = blocks.select("family", F.col("step").alias("step2"), F.col("part").alias("part2"))
    pairs = blocks.join(other, "family").where("step2 - step between 0 and 1 and (step2 > step or part2 >= part)")
    task = F.xxhash64("family", "step", "part", "step2", "part2").alias("task")
    sides = pairs.select("family", "step", "part", task, F.lit(0).alias("side")).union(
        pairs.where("step2 > step or part2 > part").select("family", F.col("step2").alias("step"), F.col("part2").alias("part"), task, F.lit(1).alias("side"))
    )
    at = placed.join(steps.select("family", "step", "parts"), ["family", "step"]).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    work = at.join(sides, ["family", "step", "part"]).select("doc_id", "task", "side")
    return work.join(sets, "doc_id").select("task", "side", "doc_id", "shingles").repartition("task").sortWithinPartitions("task").mapInArrow(_confirm(percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Component of every document under links of ``percent`` or more similarity.

    Needs ``doc_id`` and ``text``; returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id reachable) and ``kept`` (whether it is the
    document's own).  Words are lower-cased for A to Z.  A null or empty text
    has no shingles and no links.  Rows with a null id take part in no group:
    their component is null and they are kept.  A repeated id counts as one
    document with the links of all its rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signatures = saved(map_arrow(docs, _signatures, "doc_id long, n_shingles long, h1 long, h2 long, chosen array<long>, sketch binary"), "signatures")
    filled = signatures.where("n_shingles > 0 and doc_id is not null")
    # Documents with equal sets are one in all that follows.
    equal = filled.groupBy("n_shingles", "h1", "h2").agg(F.min("doc_id").alias("b"))
    copies = filled.join(equal, ["n_shingles", "h1", "h2"]).select(F.col("doc_id").alias("a"), "b").where("a != b")
    distinct = saved(filled.join(copies.select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_anti").dropDuplicates(["doc_id"]), "distinct-sets")
    families = components(_candidates(distinct)).select(F.col("id").alias("doc_id"), F.col("component").alias("family"))
    links = _confirmed(docs, distinct, families, percent)
    groups = components(links.union(copies)).select(F.col("id").alias("doc_id"), "component")
    component = F.coalesce("component", "doc_id")
    return (
        signatures.select("doc_id", "n_shingles").join(groups, "doc_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, n_shingles, component_id, kept."""
    return near_duplicates(documents(spark, tables_dir))
