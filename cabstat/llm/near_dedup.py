"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A text is a set of five-word shingles. Each shingle is a Poisson process whose rate is its
weight; every arrival falls into one of the signature's registers, which keeps the earliest.
Two texts agree in a register with their probability Jaccard similarity. All shingles weigh
the same, however often a text repeats them, so this is the Jaccard similarity of the sets,
by which links are defined.
Arrivals later than the latest register cannot change anything, so a shingle stops there:
most need only one draw.

Signatures are cut into bands, and texts that share a band, or two neighbouring bands, meet
in a bucket. Pairs are verified by the exact Jaccard similarity of their shingle sets, and
connected documents form a class. This takes two passes. In the first, every text is
compared with each bucket's smallest and largest document, which joins most of a large group
of near copies at a cost that grows with the texts. In the second, the buckets that still
hold several classes compare all their texts across classes, so texts that share a template
with many strangers find their own near copies too. Only there does the work grow with the
square of a group's size, and it is dealt out in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstat.llm.components import components
from cabstat.llm.store import stored
from cabstat.llm.text import distinct_with_counts, mixed, shingles_of, text_blocks, words_of

WIDTH = 5
SIMILARITY = 0.8
BANDS = 24
BAND_ROWS = 5
BLOCK_TEXTS = 500


def probability_signatures(
    elements: np.ndarray, rows: np.ndarray, weights: np.ndarray, n_rows: int, registers: int
) -> np.ndarray:
    """ProbMinHash signatures, one line for each row; a row without elements has zeros."""
    earliest = np.full(n_rows * registers, np.inf)
    holder = np.zeros(n_rows * registers, np.uint64)
    last = np.full(n_rows, np.inf)
    state, time = mixed(elements + np.uint64(0x5851F42D4C957F2D)), np.zeros(len(elements))
    while len(elements):
        state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
        uniform = ((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53
        time = time - np.log(uniform) / weights
        slot = rows * registers + (mixed(state) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, slot, time)
        won = earliest[slot] == time
        holder[slot[won]] = elements[won]
        last = earliest.reshape(n_rows, registers).max(axis=1)
        on = time < last[rows]
        elements, rows, weights, state, time = elements[on], rows[on], weights[on], state[on], time[on]
    return holder.reshape(n_rows, registers)


def bucket_keys(signatures: np.ndarray) -> np.ndarray:
    """For each row, a key for every band and for every two neighbouring bands."""
    n = len(signatures)
    bands = np.zeros((n, BANDS), np.uint64)
    for k in range(BAND_ROWS):
        bands = mixed(bands + signatures.reshape(n, BANDS, BAND_ROWS)[:, :, k] + np.uint64(k + 1))
    bands = mixed(bands + np.arange(BANDS, dtype=np.uint64))
    return np.concatenate([bands, mixed(bands + mixed(np.roll(bands, -1, axis=1)))], axis=1)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(1), lower=True):
            elements, rows, _ = distinct_with_counts(*shingles_of(words_of(block), WIDTH))
            signatures = probability_signatures(elements, rows, np.ones(len(elements)), block.rows, BANDS * BAND_ROWS)
            keys = bucket_keys(signatures).view(np.int64)
            filled = np.zeros(block.rows, bool)
            filled[rows] = True
            sizes = np.where(filled, keys.shape[1], 0)
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            part = batch.slice(block.first_row, block.rows)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(2), pa.ListArray.from_arrays(offsets, pa.array(keys[filled].ravel()))],
                ["doc_id", "digest", "buckets"],
            )


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for block in text_blocks(texts, lower=True):
        elements, rows, _ = distinct_with_counts(*shingles_of(words_of(block), WIDTH))
        ends = np.searchsorted(rows, np.arange(block.rows + 1))
        for i in range(block.rows):
            yield elements[ends[i] : ends[i + 1]]


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Jaccard similarity of the shingle sets of text_a and text_b."""
    for batch in batches:
        found = []
        for one, other in zip(_shingle_sets(batch.column(2)), _shingle_sets(batch.column(3))):
            shared = len(np.intersect1d(one, other, assume_unique=True))
            found.append(shared / max(1, len(one) + len(other) - shared))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.float64())], ["a", "b", "similarity"])


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = pa.array([x.tobytes() for x in _shingle_sets(batch.column(1))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["a", "shingles"])


def class_links(roots: np.ndarray, sets: list[np.ndarray], similarity: float) -> set[tuple[int, int]]:
    """Pairs of different roots, larger first, of which two texts are similar enough."""
    sizes = np.array([len(x) for x in sets])
    elements, places = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    names, of, members = np.unique(roots, return_inverse=True, return_counts=True)
    found = set()
    inside = np.zeros(len(elements), bool)
    # Of two texts in different classes, one at least is outside the largest class.
    for i in np.flatnonzero(of != members.argmax()):
        own = places[starts[i] : starts[i] + sizes[i]]
        inside[own] = True
        shared = np.add.reduceat(inside[places], starts, dtype=np.int64)
        inside[own] = False
        near = shared / (sizes + sizes[i] - shared) >= similarity
        found.update((int(max(r, roots[i])), int(min(r, roots[i]))) for r in np.unique(roots[near]) if r != roots[i])
    return found


def links_between_classes(rows: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """(a, b): classes that meet in a bucket and have a pair of similar texts there.

    ``rows`` has (doc_id, text), and ``members`` has (a, root, buckets) for every distinct
    text, its class being the one found by comparison with each bucket's smallest and
    largest document. Those two are left out here: they were compared with all others.
    """
    # Texts that share two neighbouring bands share each of them.
    members = members.select("a", "root", F.explode(F.slice("buckets", 1, BANDS)).alias("bucket"))
    several = (
        members.groupBy("bucket")
        .agg(F.min("a").alias("low"), F.max("a").alias("high"), F.count(F.lit(1)).alias("n"), F.min("root").alias("r"), F.max("root").alias("s"))
        .where("n > 3 and r < s")
        .select("bucket", "low", "high")
    )
    inner = stored(members.join(several, "bucket").where("a != low and a != high").drop("low", "high"), "inner-members")
    unsettled = inner.groupBy("bucket").agg(F.min("root").alias("r"), F.max("root").alias("s")).where("r < s").select("bucket")
    open_members = inner.join(unsettled, "bucket")
    sizes = stored(open_members.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n")), "classes-in-buckets")
    large = F.col("n") > BLOCK_TEXTS
    # A large class has blocks of its own. Two of these never meet: all is settled between them.
    plan = sizes.groupBy("bucket").agg(
        F.collect_list(F.when(large, F.struct("root", F.ceil(F.col("n") / BLOCK_TEXTS).alias("blocks")))).alias("own"),
        F.ceil(F.sum(F.when(~large, F.col("n"))) / BLOCK_TEXTS).alias("shared"),
    )
    numbered = lambda owner, n: F.transform(F.sequence(F.lit(1), n.cast("int")), lambda i: F.struct(owner.cast("long").alias("owner"), i.alias("number")))
    mine = F.get(F.filter("own", lambda c: c.root == F.col("root")), 0)
    block = F.struct(mine.root.alias("owner"), (1 + F.pmod(F.xxhash64("a"), F.coalesce(mine.blocks, "shared"))).cast("int").alias("number"))
    owned = F.flatten(F.transform(F.filter("own", lambda c: c.root != F.col("root")), lambda c: numbered(c.root, c.blocks)))
    common = F.when(F.col("shared") > 0, numbered(F.lit(None), F.col("shared"))).otherwise(F.array().cast("array<struct<owner:bigint,number:int>>"))
    dealt = stored(
        open_members.join(plan, "bucket")
        .withColumn("block", block).withColumn("other", F.explode(F.concat(owned, common)))
        .select("a", "root", "bucket", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("other")),
        "blocks",
    )
    sets = (
        rows.join(dealt.select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_semi")
        .mapInArrow(_with_sets, "a long, shingles binary")
        .where("octet_length(shingles) > 0")
    )

    def compared(group: pa.Table) -> pa.Table:
        shingles = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["shingles"]]
        found = class_links(group["root"].to_numpy(), shingles, similarity)
        return pa.table({"a": pa.array([x[0] for x in found], pa.int64()), "b": pa.array([x[1] for x in found], pa.int64())})

    return dealt.join(sets, "a").groupBy("bucket", "one", "other").applyInArrow(compared, "a long, b long")


def links_to_centres(rows: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Distinct texts, their verified links to the outer documents of buckets, and each document's text.

    (digest, a, buckets, copies) for every distinct text, represented by its smallest doc_id
    ``a``; (a, b, similarity) for linked representatives; and (doc_id, digest) for every row.
    """
    signed = rows.select("doc_id", "text", F.unhex(F.md5("text")).alias("digest")).mapInArrow(
        _signed, "doc_id long, digest binary, buckets array<long>"
    )
    signed = stored(signed, "signatures")
    texts = signed.groupBy("digest").agg(F.min(F.struct("doc_id", "buckets")).alias("first"), F.count(F.lit(1)).alias("copies"))
    texts = stored(texts.select("digest", F.col("first.doc_id").alias("a"), "first.buckets", "copies"), "distinct-texts")

    members = texts.select("a", F.explode("buckets").alias("bucket"))
    centres = (
        members.groupBy("bucket").agg(F.min("a").alias("low"), F.max("a").alias("high")).where("low < high")
    )
    pairs = (
        members.join(centres, "bucket")
        .select("a", F.explode(F.array("low", "high")).alias("b"))
        .where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    pairs = stored(pairs, "candidates")
    with_texts = (
        pairs.join(rows.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(rows.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
    )
    links = with_texts.mapInArrow(_similar, "a long, b long, similarity double").where(F.col("similarity") >= similarity)
    return texts, stored(links, "near-links"), signed.select("doc_id", "digest")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id, copies) for every document with a doc_id.

    Documents share a class if a chain of links joins them: identical texts, or texts
    whose sets of lower-cased five-word shingles have a Jaccard similarity of at least
    ``similarity``. ``class_id`` is the class's smallest doc_id; ``copies`` counts the
    rows with exactly this text. A text of one to four words is a single shingle; texts
    without words link only to identical ones; a null text is empty. Rows that repeat a
    doc_id share a class if their texts do. Rows with a null doc_id are left out, since
    nothing could refer to them; an empty table gives no rows.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).where("doc_id is not null")
    texts, links, ids = links_to_centres(rows, similarity)
    roots = components(links)
    members = texts.join(roots, texts["a"] == roots["id"], "left").withColumn("root", F.coalesce("root", "a")).drop("id")
    joined = components(links_between_classes(rows, members, similarity)).withColumnRenamed("root", "class_id")
    classes = members.join(joined, members["root"] == joined["id"], "left").select(
        "digest", F.coalesce("class_id", "root").alias("class_id"), "copies"
    )
    return ids.join(classes, "digest").select("doc_id", "class_id", "copies")
