"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A document's set holds its distinct five-word shingles. Its sketch has one
16-bit register per hash function: the leading-zero count of the smallest hash
value and the ten bits after its leading one. Bands of registers name buckets;
documents that share a bucket are candidates. Candidates pass a similarity
estimate from all registers, corrected for registers that agree by chance, and
then a comparison of their full sets.

Documents with equal sets form one class and take part once. Inside a bucket,
members are compared with one centre at a time: a round links most of a group to
one centre, and only members that are still in different components go on. What a
few rounds leave is compared exhaustively, pair by pair in small buckets and block
by block in large ones, so no group size or bucket size has a cap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaywatch.llm.components import components
from replaywatch.llm.storage import store
from replaywatch.llm.texts import mix, shingle_sets

BANDS = 48
ROWS = 5
MANTISSA_BITS = 10
SIMILARITY_PERCENT = 75
# Standard errors by which an estimate may fall short of the threshold and still be verified.
MARGIN = 5.5
# Rounds of one centre per bucket before the rest is compared exhaustively.
MAX_ROUNDS = 2

# Members up to which the pairs of a bucket are listed, and members in a block of a larger one.
SMALL_BUCKET = 32
BLOCK_MEMBERS = 1024
# Shingles that a block's sets hold together, on average, and those compared in one matrix product.
BLOCK_SHINGLES = 1 << 20
PRODUCT_SHINGLES = 2048

# Rows of 64 bits in the table that tells tasks which texts may be needed.
SLOTS = 1 << 20

_HASHES = BANDS * ROWS
_seeds = mix(np.arange(1, 2 * _HASHES + 1, dtype=np.uint64))
_MULTIPLIERS = (_seeds[:_HASHES] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_OFFSETS = (_seeds[_HASHES:] >> np.uint64(32)).astype(np.uint32)


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set of 64-bit shingle hashes: one uint16 per hash function."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(_HASHES, 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(values), 512):
        permuted = values[i:i + 512, None] * _MULTIPLIERS
        permuted += _OFFSETS
        np.minimum(smallest, permuted.min(axis=0), out=smallest)
    # A double's exponent and top mantissa bits are the leading-zero count and the bits after the one.
    bits = (smallest.astype(np.float64) + 1.0).view(np.int64) >> (52 - MANTISSA_BITS)
    return (bits - (1023 << MANTISSA_BITS)).astype(np.uint16)


def chance_agreement(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Expected share of equal registers between unrelated sets of n and m shingles."""
    total = (n + m)[:, None].astype(np.float64)
    top = 2.0 ** -np.arange(33)
    inside = np.exp(-total * top / 2) - np.exp(-total * top)
    cell = top / 2 / (1 << MANTISSA_BITS)
    return np.minimum((inside * cell).sum(axis=1) * n * m / total[:, 0], 0.5)


def estimate(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Similarity of set pairs from their register rows, corrected for chance agreement."""
    chance = chance_agreement(n, m)
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, sketches = [], [], []
        for shingle_set in shingle_sets(batch.column("text")):
            sizes.append(len(shingle_set))
            if len(shingle_set):
                other = mix(shingle_set + np.uint64(0x632BE59BD9B4E019))
                digests.append(np.array([shingle_set.sum(), other.sum()], dtype=np.uint64).tobytes())
                sketches.append(registers(shingle_set).tobytes())
            else:
                digests.append(None)
                sketches.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()),
             pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())],
            ["doc_id", "n_shingles", "digest", "sketch"])


def _least_estimate() -> float:
    error = np.sqrt(SIMILARITY_PERCENT * (100 - SIMILARITY_PERCENT)) / 100 / np.sqrt(_HASHES)
    return SIMILARITY_PERCENT / 100 - MARGIN * error


def _similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two full sets reach the similarity."""
    shared = len(np.intersect1d(x, y, assume_unique=True))
    union = len(x) + len(y) - shared
    return union > 0 and 100 * shared >= SIMILARITY_PERCENT * union


def _sketch_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(-1, _HASHES)


def _alike_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [_sketch_rows(batch.column(c)) for c in ("sketch_a", "sketch_b")]
        sizes = [batch.column(c).to_numpy() for c in ("n_a", "n_b")]
        near = estimate(*rows, *sizes) >= _least_estimate()
        yield batch.select(["a", "b"]).filter(pa.array(near))


def _confirmed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = list(map(_similar, shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents named by ``ids`` (id), once each.

    Few documents are in a pair, so most texts are dropped where they are read, by a bit
    at a hash of their id. Only those whose bit is set are shuffled and compared by id.
    """
    def bit(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(64 * SLOTS))

    one = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(bit("id"), F.lit(64)).cast("int"))
    needed = ids.groupBy(F.floor(bit("id") / 64).alias("slot")).agg(F.bit_or(one).alias("bits"))
    is_set = F.bit_get("bits", F.pmod(bit("doc_id"), F.lit(64)).cast("int")) == 1
    likely = docs.join(F.broadcast(needed), (F.floor(bit("doc_id") / 64) == F.col("slot")) & is_set, "left_semi")
    return likely.join(ids, likely.doc_id == ids.id, "left_semi").dropDuplicates(["doc_id"])


def _confirm(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of class ids whose full shingle sets are similar enough."""
    a = classes.select(F.col("id").alias("a"), F.col("n_shingles").alias("n_a"), F.col("sketch").alias("sketch_a"))
    b = classes.select(F.col("id").alias("b"), F.col("n_shingles").alias("n_b"), F.col("sketch").alias("sketch_b"))
    alike = store(pairs.join(a, "a").join(b, "b")
                  .select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b")
                  .mapInArrow(_alike_batches, "a long, b long"), "alike")
    ids = alike.select(F.col("a").alias("id")).union(alike.select("b")).distinct()
    texts = store(_texts(docs, ids), "texts")
    return (alike.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .select("a", "b", "text_a", "text_b")
            .mapInArrow(_confirmed_batches, "a long, b long"))


def _shared_shingles(sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """How many shingles each set of ``rows`` shares with each of ``columns``.

    Sets become 0/1 vectors over the shingles that more than one of them holds, a
    stretch of shingles at a time, and a matrix product counts for all pairs at once.
    """
    hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    same = hashes[1:] == hashes[:-1]
    several = np.concatenate((same, [False])) | np.concatenate(([False], same))
    shingle = np.cumsum(np.concatenate(([True], ~same)) & several)[several] - 1
    owner = owner[several]
    shared = np.zeros((len(rows), len(columns)), dtype=np.float32)
    for start in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, PRODUCT_SHINGLES):
        part = slice(*np.searchsorted(shingle, [start, start + PRODUCT_SHINGLES]))
        holds = np.zeros((len(sets), PRODUCT_SHINGLES), dtype=np.float32)
        holds[owner[part], shingle[part] - start] = 1
        shared += holds[rows] @ holds[columns].T
    return shared.astype(np.int64)


def _block_links(rows: pa.Table) -> pa.Table:
    """Links between different components of two blocks of members, or within one."""
    ids, component, own = (rows.column(c).to_numpy() for c in ("id", "component", "own"))
    sets = list(shingle_sets(rows.column("text").combine_chunks()))
    sizes = np.array([len(s) for s in sets])
    one_block = own.min() == own.max()
    first = np.arange(len(ids)) if one_block else np.flatnonzero(own == own.min())
    second = first if one_block else np.flatnonzero(own != own.min())
    shared = _shared_shingles(sets, first, second)
    union = sizes[first][:, None] + sizes[second] - shared
    linked = (100 * shared >= SIMILARITY_PERCENT * union) & (component[first][:, None] != component[second])
    x, y = np.nonzero(np.triu(linked) if one_block else linked)
    return pa.table({"a": pa.array(ids[first[x]], pa.int64()), "b": pa.array(ids[second[y]], pa.int64())})


def _links_in_families(members: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between different components of each family of ``members`` (family, id, component).

    A family is cut into blocks of bounded size, and a task compares two of them, so
    none holds a whole family and only links leave it.
    """
    members = members.join(classes.select("id", "n_shingles"), "id")
    blocks = members.groupBy("family").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_MEMBERS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    placed = members.join(blocks, "family").withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    meets = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    placed = placed.select("family", "id", "component", "own", meets)
    ids = members.select("id").distinct()
    texts = _texts(docs, ids).toDF("id", "text")
    return placed.join(texts, "id").groupBy(
        "family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).applyInArrow(
        _block_links, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicate documents.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest doc_id reachable over links, itself included) and
    ``kept`` (it names its component). Two documents are linked when 100 times
    their shared shingles reach 75 times their union. Null, empty and blank texts
    have no shingles and no links; a row without doc_id has no links, a null
    component and is kept. Rows that repeat a doc_id count as copies of it.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = store(docs.mapInArrow(
        _sketch_batches, "doc_id long, n_shingles long, digest binary, sketch binary"), "sketches")
    usable = sketches.filter("digest is not null and doc_id is not null")
    classes = store(usable.groupBy("digest", "n_shingles")
                    .agg(F.min("doc_id").alias("id"), F.first("sketch").alias("sketch")), "classes")

    width = 2 * ROWS
    bands = [F.xxhash64(F.lit(i), F.substring("sketch", i * width + 1, width)) for i in range(BANDS)]
    buckets = classes.select("id", F.explode(F.array(*bands)).alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    members = store(buckets.join(shared, "bucket"), "members")

    links, labels = None, None
    for round_no in range(MAX_ROUNDS + 1):
        if labels is None:
            placed = members.withColumn("component", F.col("id"))
        else:
            placed = members.join(labels, members.id == labels.node, "left").select(
                "bucket", "id", F.coalesce("component", "id").alias("component"))
        parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
        open_buckets = parts.groupBy("bucket").agg(
            ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs"),
            F.sum("n").alias("n"), F.max_by("component", "n").alias("family")).filter("pairs > 0")
        open_buckets = store(open_buckets, "open-buckets")
        left = open_buckets.agg(F.sum("pairs"), F.sum("n")).first()
        if not left[0]:
            break
        placed = placed.join(open_buckets.select("bucket", "family", F.col("n").alias("size")), "bucket")
        exhaustive = round_no == MAX_ROUNDS or left[0] <= 2 * left[1]
        if exhaustive:
            small = placed.filter(F.col("size") <= SMALL_BUCKET).select("bucket", "id", "component")
            met = small.join(small.toDF("bucket", "other", "other_component"), "bucket").filter(
                "component < other_component")
        else:
            order = F.xxhash64(F.lit(round_no), "id")
            centres = placed.groupBy("bucket").agg(F.min_by(F.struct("id", "component"), order).alias("centre"))
            met = placed.join(centres, "bucket").select(
                "id", "component", F.col("centre.id").alias("other"),
                F.col("centre.component").alias("other_component")).filter("component <> other_component")
        pairs = met.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
        found = _confirm(pairs, classes, docs)
        if exhaustive:
            large = placed.filter(F.col("size") > SMALL_BUCKET).select("family", "id", "component").distinct()
            found = found.union(_links_in_families(large, classes, docs))
        found = store(found, "confirmed")
        links = found if links is None else links.union(found)
        labels = store(components(links), "labels")
        if exhaustive:
            break

    grouped = classes.select("digest", F.col("n_shingles").alias("size"), F.col("id").alias("component"))
    if labels is not None:
        grouped = classes.join(labels, classes.id == labels.node, "left").select(
            "digest", F.col("n_shingles").alias("size"), F.coalesce("component", "id").alias("component"))
    found = sketches.join(grouped, (sketches.digest == grouped.digest) & (sketches.n_shingles == grouped.size)
                          & sketches.doc_id.isNotNull(), "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, with one document of each near-duplicate group."""
    dropped = near_duplicates(docs).filter("not kept").select(F.col("doc_id").alias("dropped"))
    return docs.join(dropped, docs["doc_id"] == dropped["dropped"], "left_anti")
