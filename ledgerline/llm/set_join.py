"""Near-duplicate documents: an exact similarity join on sets of word shingles.

Two sets of sizes a <= b with a Jaccard similarity of at least 0.8 differ in at
most a / 4 shingles. The universe of shingle hashes is cut into more segments
than that, so similar sets agree in whole segments, and hashes of segment
contents meet in the same bucket. How many segments a set gets depends on its
size band; a set that a partner of the next lower band may match is indexed
there too.

Cost decides how much of a bucket is compared. In buckets of up to three sets
every pair is verified. In larger ones each set is compared with the one that
shares most segments with others, often the text that copies were made from,
and with its neighbour, which finds the groups of copies. Sets that may still
have a similar one in another group are compared by their rarest shingles among
those that several groups have: similar sets share one of them, and texts that
only have a long passage in common don't.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import text_scan as scan
from ledgerline.llm.bit_table import bit_table, present
from ledgerline.llm.components import components
from ledgerline.llm.shared_tables import stored

WORDS = 5
#: Two sets are linked when 100 * common shingles >= SIMILARITY * distinct shingles of both.
SIMILARITY = 80
BAND_RATIO = 1.5
SPARE_SEGMENTS = 48
#: Parts of the hash range whose shingles are counted for a quick comparison of two sets.
CELLS = 128
#: Buckets of several sets count as a sign of similarity when two sets are neighbours in so many.
SIGNS = 3
#: Partners of one set that are compared with it in the same task.
PARTNERS = 500
#: Bits of the fixed-size table that tells tasks which documents take part in a comparison.
TABLE_BITS = 24


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    texts = scan.Scan(column, fold_case=True)
    words = texts.words(scan.NOT_BLANK)
    start, value = scan.windows(words, WORDS)
    bounds = np.searchsorted(start, words.first)
    for first, last, a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(),
                                 bounds[:-1].tolist(), bounds[1:].tolist()):
        if 0 < last - first < WORDS:
            short = words.value[first:last] * np.arange(3, 3 + 2 * (last - first), 2, dtype=np.uint64)
            yield scan.mix(short.sum(keepdims=True, dtype=np.uint64))
            continue
        found = np.sort(value[a:b])
        if len(found):
            found = found[np.concatenate(([True], found[1:] != found[:-1]))]
        yield found


def set_id(shingles: np.ndarray) -> int:
    """A hash of the whole set as a signed 64-bit number."""
    total = scan.mix(shingles).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(shingles))
    return int(scan.mix(total).view(np.int64)[0])


@functools.lru_cache(None)
def band_sizes(band: int) -> tuple[int, int]:
    """Largest set size of a band, and its number of segments.

    Small sets, whose common phrases weigh most, get more segments than the
    differences that similar sets can have, so that they can spare many.
    """
    largest = int(4 * BAND_RATIO ** band)
    differing = largest // 4
    return largest, differing + 1 + max(differing // 8, min(largest // 2, SPARE_SEGMENTS))


@functools.lru_cache(None)
def _segments(band: int) -> tuple[np.ndarray, np.ndarray]:
    """Where segments start in the hash range, and a number to tell each from all others."""
    count = band_sizes(band)[1]
    edges = np.array([(i << 64) // count for i in range(count)], np.uint64)
    return edges, scan.mix(np.arange(count, dtype=np.uint64) + np.uint64((band + 1) << 40))


def signatures(shingles: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Hashes of the set's segments in its bands, and how many it may leave out in an even and in an odd band.

    A set has at most two bands, which follow each other; the lowest bit of a
    hash is that of its band.

    Empty segments agree for most sets and are left out, unless a set has so
    many that it could agree with a similar one in nothing else.
    """
    size = len(shingles)
    if size < 4:  # no other set is similar
        return np.zeros(0, np.uint64), [0, 0]
    band = 0
    while band_sizes(band)[0] < size:
        band += 1
    bands = [band]
    if band and SIMILARITY * size <= 100 * band_sizes(band - 1)[0]:
        bands.append(band - 1)
    running = np.zeros(size + 1, np.uint64)
    np.cumsum(scan.mix(shingles), out=running[1:])
    found, spare = [], [0, 0]
    for k in bands:
        edges, salt = _segments(k)
        bounds = np.append(np.searchsorted(shingles, edges), size)
        value = scan.mix(running[bounds[1:]] - running[bounds[:-1]] + salt) & np.uint64(2**64 - 2) | np.uint64(k & 1)
        full = bounds[1:] > bounds[:-1]
        left = len(edges) - size // 4 - 1 - int((~full).sum())
        found.append(value if left < 0 else value[full])
        spare[k & 1] = max(left, 0)
    return np.concatenate(found), spare


def cells(shingles: np.ndarray) -> list[int]:
    """How many shingles each part of the hash range has, 127 at most."""
    counts = np.bincount((shingles >> np.uint64(57)).astype(np.int64), minlength=CELLS)
    return np.minimum(counts, 127).tolist()


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_shingles", "node", "spare_even", "spare_odd", "cells"]
    kinds = [pa.int64()] * 5 + [pa.list_(pa.int8())]
    for batch in batches:
        for first, part in scan.slices(batch.column(1)):
            rows = [(batch.column(0)[k].as_py(), len(shingles), set_id(shingles) if len(shingles) else None,
                     *signatures(shingles)[1], cells(shingles)) for k, shingles in enumerate(shingle_sets(part), first)]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names)


def _signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(signature, node) of the task's distinct sets."""
    seen = set()
    for batch in batches:
        for _, part in scan.slices(batch.column(0)):
            values, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for shingles in shingle_sets(part):
                if len(shingles) < 4 or (node := set_id(shingles)) in seen:
                    continue
                seen.add(node)
                values.append(signatures(shingles)[0])
                nodes.append(np.full(len(values[-1]), node))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(values).view(np.int64)),
                                              pa.array(np.concatenate(nodes))], ["signature", "node"])


def _packed(batches: Iterator[pa.RecordBatch], table: Broadcast) -> Iterator[pa.RecordBatch]:
    """(doc_id, compressed text, its size) of the documents whose place the table may hold."""
    codec = pa.Codec("zstd")
    for batch in batches:
        batch = batch.filter(pa.array(present(table.value, batch.column(2).to_numpy())))
        texts = batch.column(1).cast(pa.binary())
        packed = [codec.compress(x.as_buffer(), asbytes=True) for x in texts]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary()), pc.binary_length(texts)],
                                         ["doc_id", "packed", "n_bytes"])


def _unpacked_sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and shingles of the rows (group, node, packed, n_bytes) whose text has the set ``node``."""
    codec = pa.Codec("zstd")
    nodes, sizes = batch.column(1).to_pylist(), batch.column(3).to_pylist()
    first = 0
    while first < len(nodes):
        last, total = first, 0
        while last < len(nodes) and (last == first or total + sizes[last] <= scan.SLICE_BYTES):
            total += sizes[last]
            last += 1
        texts = pa.array([codec.decompress(batch.column(2)[k].as_buffer(), sizes[k], asbytes=True)
                          for k in range(first, last)], pa.binary())
        for k, shingles in enumerate(shingle_sets(texts), first):
            if len(shingles) and set_id(shingles) == nodes[k]:  # not another text under the same doc_id
                yield k, shingles
        first = last


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The similar pairs of rows (hub, node, packed, n_bytes) in which each hub's own text comes before its partners'."""
    hub, of_hub = None, np.zeros(0, np.uint64)
    for batch in batches:
        hubs, nodes = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        found = []
        for k, shingles in _unpacked_sets(batch):
            if nodes[k] == hubs[k]:
                hub, of_hub = nodes[k], shingles
            elif hubs[k] == hub:
                both = np.sort(np.concatenate((of_hub, shingles)))
                common = int((both[1:] == both[:-1]).sum())
                if 100 * common >= SIMILARITY * (len(both) - common):
                    found.append((hub, nodes[k]))
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(shingle, node, component, size) for every shingle of the rows (component, node, packed, n_bytes)."""
    for batch in batches:
        for k, shingles in _unpacked_sets(batch):
            own = [pa.repeat(x, len(shingles)) for x in (batch.column(1)[k], batch.column(0)[k], pa.scalar(len(shingles)))]
            yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), *own],
                                             ["shingle", "node", "component", "size"])


def _with_texts(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """The rows with the compressed text of their ``doc_id``; only texts that are needed are sent."""
    table = bit_table(rows.select(F.xxhash64("doc_id")), TABLE_BITS)
    texts = (documents.where("doc_id IS NOT NULL").select("doc_id", "text", F.xxhash64("doc_id").alias("place"))
             .mapInArrow(functools.partial(_packed, table=table), "doc_id long, packed binary, n_bytes int"))
    return texts.join(rows, "doc_id")


def _verified(pairs: DataFrame, documents: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of nodes whose sets are similar, found from the whole texts.

    The text of each ``a`` meets those of its partners in one task, so it is
    sent once for all of them; a set of very many partners has them split over
    several tasks, and its text goes to each.
    """
    partners = pairs.groupBy("a").agg(F.count("*").alias("n"))
    pairs = pairs.join(partners, "a").selectExpr("a AS hub", "b AS node", f"pmod(xxhash64(b), n div {PARTNERS} + 1) AS part")
    roles = stored(pairs.union(pairs.selectExpr("hub", "hub", "part").distinct())
                   .join(sets.select("node", "doc_id"), "node"), "roles")
    found = (_with_texts(roles, documents).repartition("hub", "part")
             .sortWithinPartitions("hub", "part", F.expr("node <> hub"))
             .select("hub", "node", "packed", "n_bytes").mapInArrow(_similar, "a long, b long"))
    return stored(found.distinct(), "similar")


def _plausible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets may be similar: sets of a and b shingles then differ in at most (a + b) / 9."""
    facts = sets.select("node", "size", "cells")
    differing = "aggregate(zip_with(cells_a, cells_b, (x, y) -> abs(int(x) - int(y))), 0, (total, x) -> total + x)"
    return (pairs.join(facts.toDF("a", "size_a", "cells_a"), "a").join(facts.toDF("b", "size_b", "cells_b"), "b")
            .where(f"100 * least(size_a, size_b) >= {SIMILARITY} * greatest(size_a, size_b) "
                   f"AND {100 + SIMILARITY} * {differing} <= {100 - SIMILARITY} * (size_a + size_b)")
            .select(*pairs.columns))


def _across(crowded: DataFrame, documents: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of sets (node, component, doc_id) that may be similar though their components differ.

    Every set lists its shingles that several components have, the commonest
    first. At the rarest shingle that two sets share, both lists are at least as
    long as what they have in common, so a similar pair meets far down in both
    lists. A shared passage makes up the head of a list only.
    """
    rows = (_with_texts(crowded, documents).select("component", "node", "packed", "n_bytes")
            .mapInArrow(_shingle_rows, "shingle long, node long, component long, size long"))
    several = rows.selectExpr("*", "count(*) OVER (PARTITION BY shingle) AS n",
                              "min(component) OVER (PARTITION BY shingle) AS x",
                              "max(component) OVER (PARTITION BY shingle) AS y").where("x < y")
    # Equal rows, from a text that is stored twice under one doc_id, share a place.
    listed = several.selectExpr("shingle", "node", "component", "size",
                                "dense_rank() OVER (PARTITION BY node ORDER BY n DESC, shingle) AS place")
    larger = stored(listed.where(f"100 * place >= {SIMILARITY} * size"), "rare")
    smaller = (larger.where(f"{100 + SIMILARITY} * place >= {2 * SIMILARITY} * size")
               .toDF("shingle", "b", "other", "size_b", "place_b"))
    return (larger.withColumnRenamed("node", "a").join(smaller, "shingle")
            .where("component <> other AND (size_b < size OR size_b = size AND b < a) AND "
                   f"{100 + SIMILARITY} * least(place, place_b) >= {SIMILARITY} * (size + size_b)")
            .select("a", "b").distinct())


def similar_groups(documents: DataFrame) -> DataFrame:
    """Number of distinct shingles and group of every document.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    doc_id that chains of similar documents reach. Texts without words, null
    ones too, are linked with nothing. Rows with a repeated id stay separate
    rows; a null id gives a null component unless its text has a similar one.
    Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = stored(documents.mapInArrow(_profiles, "doc_id long, n_shingles long, node long, spare_even long, spare_odd long, cells array<tinyint>"), "profiles")
    sets = profiles.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("spare_even").alias("spare_even"),
        F.first("spare_odd").alias("spare_odd"), F.first("cells").alias("cells"))

    members = documents.select("text").mapInArrow(_signature_rows, "signature long, node long")
    buckets = stored(members.selectExpr("signature", "node", "count(*) OVER (PARTITION BY signature) AS n")
                     .where("n > 1"), "buckets")
    # A text that others were made from shares more segments with them than they do with each other.
    order = "PARTITION BY signature ORDER BY weight DESC, node"
    pairs = (buckets.selectExpr("*", "sum(n) OVER (PARTITION BY node) AS weight")
             .selectExpr("signature", "node", "n", f"first(node) OVER ({order}) AS first", f"lag(node) OVER ({order}) AS previous")
             .where("node <> previous AND node <> first")
             .select(F.explode(F.array_distinct(F.array("first", "previous"))).alias("a"), F.col("node").alias("b"), "n")
             .groupBy("a", "b").agg(F.count("*").alias("shared"), F.min("n").alias("n"))
             .where((F.col("n") <= 3) | (F.col("shared") >= SIGNS)))
    pairs = stored(_plausible(pairs, sets), "pairs")
    # The partner that shares most segments with a set joins most groups, and leaves few pairs to compare.
    links = _verified(pairs.groupBy("b").agg(F.max_by("a", F.struct("shared", "a")).alias("a")), documents, sets)
    groups = components(links)

    # Similar sets agree in more buckets than either has to spare.
    crowded = (buckets.select("signature", "node").join(groups, "node", "left")
               .withColumn("component", F.coalesce("component", "node"))
               .selectExpr("*", "min(component) OVER (PARTITION BY signature) AS x",
                           "max(component) OVER (PARTITION BY signature) AS y").where("x < y")
               .select("signature", "node", "component").distinct()
               .groupBy("node", "component", F.expr("signature & 1 = 1").alias("odd")).agg(F.count("*").alias("buckets"))
               .join(sets.drop("cells"), "node").where("buckets > if(odd, spare_odd, spare_even)")
               .select("node", "component", "doc_id").distinct())
    late = _across(stored(crowded, "crowded"), documents)
    late = _verified(stored(_plausible(late, sets), "pairs"), documents, sets)
    if not late.isEmpty():
        groups = components(links.union(late))

    least = (groups.join(sets, "node").groupBy("component").agg(F.min("doc_id").alias("least")))
    least = groups.join(least, "component").select("node", "least")
    return (profiles.join(sets.select("node", F.col("doc_id").alias("copy")), "node", "left").join(least, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("least", "copy", "doc_id").alias("component_id")))


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """Drop all but the document with the smallest id of each group of similar ones.

    Of rows with the same id one stays; rows with a null id all stay.
    """
    extra = similar_groups(documents).where("component_id < doc_id").select(F.col("doc_id").alias("extra")).distinct()
    columns = documents.columns
    kept = (documents.select("doc_id", F.struct(*columns).alias("document"))
            .join(extra, F.col("doc_id") == F.col("extra"), "left_anti"))
    kept = kept.selectExpr("document", "doc_id", "row_number() OVER (PARTITION BY doc_id ORDER BY doc_id) AS copy")
    return kept.where("copy = 1 OR doc_id IS NULL").select("document.*")
