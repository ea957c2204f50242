"""Document quality scores by kernel ridge regression on text statistics.

Each text is reduced to a few statistics of its bytes and words. Random Fourier features
approximate a Gaussian kernel over them, so that kernel regression becomes a linear one:
every partition sums its part of the normal equations, and a small system is solved.
Isotonic regression on labelled documents kept out of that fit turns its output into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstat.llm.store import stored
from cabstat.llm.text import Block, text_blocks, words_of

STATISTICS = 14
FEATURES = 200
BINS = 1000


def text_statistics(block: Block) -> np.ndarray:
    """One line of statistics for each text; an empty text has zeros."""
    data, rows = block.data, block.rows
    words = words_of(block)
    n_bytes = np.diff(block.bounds).astype(float)

    def share(mask: np.ndarray, of: np.ndarray = n_bytes) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return (sums[block.bounds[1:]] - sums[block.bounds[:-1]]) / np.maximum(of, 1)

    n_words = np.bincount(words.rows, minlength=rows).astype(float)
    upper = (data >= 65) & (data <= 90)
    upper[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)  # À to Þ
    digit = (data >= 48) & (data <= 57)
    ending = np.isin(data, np.frombuffer(b".,;:", np.uint8))
    sign = (data > 32) & (data < 127) & ~digit & ~ending & ~((data | 32) >= 97) | np.isin(data, np.frombuffer(b"{|}~[]^_`\\", np.uint8))
    keys = np.sort((words.rows.astype(np.uint64) << np.uint64(48)) | (words.hashes >> np.uint64(16)))
    distinct = np.bincount((keys[np.flatnonzero(np.diff(keys, prepend=np.uint64(2**64 - 1)))] >> np.uint64(48)).astype(np.int64), minlength=rows)
    follows = (words.hashes[1:] == words.hashes[:-1]) & (words.rows[1:] == words.rows[:-1])
    lengths = (words.ends - words.starts).astype(float)
    mean_length = np.bincount(words.rows, lengths, rows) / np.maximum(n_words, 1)
    square_length = np.bincount(words.rows, lengths**2, rows) / np.maximum(n_words, 1)
    short = np.bincount(words.rows, lengths == 1, rows) / np.maximum(n_words, 1)
    return np.column_stack([
        np.log1p(n_words),
        share(upper),
        share(digit),
        share(ending, n_words),
        np.sqrt(share(sign, n_words)),
        share(data == 10, n_words),
        share(data >= 128),
        share(data <= 32),
        distinct / np.maximum(n_words, 1),
        np.log(np.maximum(distinct, 1)) / np.log(np.maximum(n_words, 2)),
        np.bincount(words.rows[1:], follows, rows) / np.maximum(n_words, 1) if len(words.rows) else np.zeros(rows),
        np.log1p(mean_length),
        np.log1p(np.sqrt(np.maximum(square_length - mean_length**2, 0))),
        short,
    ])


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            values = pa.array(text_statistics(block).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(block.rows + 1) * STATISTICS, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_row, block.rows), lists], ["doc_id", "stats"])


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), STATISTICS)


@dataclass
class QualityModel:
    """A fitted score; small, and sent to every task."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.mean) / self.scale, -8, 8)
        return np.column_stack([np.cos(z @ self.directions + self.phases), np.ones(len(z))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.features(stats) @ self.weights, -0.5, 1.5)

    def score(self, stats: np.ndarray) -> np.ndarray:
        raw = self.raw(stats)
        return np.clip(raw, 0, 1) if self.steps is None else np.interp(raw, *self.steps)


def isotonic(positions: np.ndarray, means: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pools neighbours that decrease; (centre, value) of each pool."""
    pools: list[list[float]] = []
    for x, y, n in zip(positions, means, counts):
        pools.append([x, y, n])
        while len(pools) > 1 and pools[-2][1] >= pools[-1][1]:
            x1, y1, n1 = pools.pop()
            x0, y0, n0 = pools.pop()
            pools.append([(x0 * n0 + x1 * n1) / (n0 + n1), (y0 * n0 + y1 * n1) / (n0 + n1), n0 + n1])
    return np.array([p[0] for p in pools]), np.array([p[1] for p in pools])


def fit(labelled: DataFrame, width: float = 4.0, ridge: float = 1e-3) -> QualityModel | None:
    """Learns from ``labelled`` (doc_id, stats, label); None if it has no rows.

    Three quarters of the rows give the regression, the rest its calibration.
    """
    columns = [F.col("stats")[i] for i in range(STATISTICS)]
    sums = labelled.agg(
        F.count(F.lit(1)), *[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns]
    ).first()
    if not sums[0]:
        return None
    random = np.random.default_rng(20)
    model = QualityModel(
        np.array(sums[1 : STATISTICS + 1]),
        np.maximum(np.array(sums[STATISTICS + 1 :]), 1e-3),
        random.normal(size=(STATISTICS, FEATURES)) / width,
        random.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1),
    )
    size = FEATURES + 1
    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            x, y = model.features(_matrix(batch.column(0))), batch.column(1).to_numpy()
            total += x.T @ np.column_stack([x, y])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = (
        labelled.where(~calibrates).select("stats", F.col("label").cast("double"))
        .mapInArrow(equations, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    )
    total = np.zeros(size * (size + 1))
    for cell, value in cells:
        total[cell] = value
    total = total.reshape(size, size + 1)
    penalty = ridge * max(total[-1, -2], 1) * np.eye(size)
    model.weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])

    bins = (
        _scored(labelled.where(calibrates), model.raw, "doc_id", "label")
        .groupBy(F.floor((F.col("score") + 0.5) / 2 * BINS).alias("bin"))
        .agg(F.avg("score"), F.avg("label"), F.count(F.lit(1))).orderBy("bin").collect()
    )
    if bins:
        _, positions, means, counts = (np.array(c, float) for c in zip(*bins))
        model.steps = isotonic(positions, means, counts)
    return model


def _scored(rows: DataFrame, score, *columns: str) -> DataFrame:
    """``columns`` of ``rows``, and ``score`` of the stats."""
    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(score(_matrix(batch.column(len(columns)))), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(columns)], found], [*columns, "score"])

    return rows.select(*columns, "stats").mapInArrow(run, f"{kinds}, score double")


def quality_scores(
    docs: DataFrame, labels: DataFrame, learn_from: Column, max_labelled: int = 200_000
) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text); 1 is surely good.

    Learns from ``labels`` (doc_id, quality 0 or 1) of documents for which ``learn_from``,
    a condition on doc_id, holds; null labels don't count. Above ``max_labelled`` such
    rows it learns from a share of them, chosen by a hash of doc_id. Only the text is
    scored: equal texts get equal scores, an empty or null text that of a text without
    words, repeated rows one each. Without labels every score is 0.5.
    """
    rows = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    described = stored(rows.mapInArrow(_described, f"doc_id {kind}, stats array<double>"), "text-statistics")
    known = labels.select("doc_id", F.col("quality").alias("label")).where("label is not null").where(learn_from)
    share = max_labelled / max(max_labelled, known.count())
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    labelled = stored(described.join(known, "doc_id").select("doc_id", "stats", "label"), "labelled-statistics")
    model = fit(labelled)
    if model is None:
        return described.select("doc_id", F.lit(0.5).alias("score"))
    return _scored(described, model.score, "doc_id")
