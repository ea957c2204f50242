"""Toxic spans by a linear-chain conditional random field.

The field has two states, clean and toxic. A token speaks for toxic by the weights of its
features, the word and its beginnings; entering a toxic stretch costs more than staying in
one, so a doubtful word is tagged beside clearer ones and left alone elsewhere.

Labels mark whole documents: a clean one has no toxic token, a toxic one has at least one. The
field is fitted to just that. Summing over all taggings of the tokens gives the probability
that none is toxic, which is a document's score, and each token's marginal.

Most tokens show no known feature. A toxic stretch may go on over them but not begin there,
and a run of them multiplies the same 2 x 2 matrix again and again. Forward and backward
messages therefore jump from one token with evidence to the next by a power of that matrix:
exact marginals, at a cost that follows the evidence, not the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstat.llm.store import stored
from cabstat.llm.text import Block, mixed, run_hashes, text_blocks, words_of

PREFIXES = (4, 5, 6)
# A feature is known if so many labelled toxic documents show it, and so much more often.
MIN_DOCS = 5
MIN_LOG_ODDS = 2.0
# Pull of the weights towards 0, against one document each: few documents prove little.
PRIOR = 1.0


@dataclass
class Tokens:
    """Tokens of a block: row, place in the row, byte range, and hashed features."""

    rows: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    n_rows: int


def lowered(block: Block) -> Block:
    """The block with A-Z and À-Þ in lower case, every letter at its place."""
    data, before = block.data, np.concatenate([[0], block.data[:-1]])
    upper = (data >= 65) & (data <= 90) | (before == 0xC3) & (data >= 0x80) & (data <= 0x9E) & (data != 0x97)
    return Block(block.first_row, np.where(upper, data + 32, data).astype(np.uint8), block.bounds)


def tokens_of(block: Block) -> Tokens:
    """Words without the ASCII signs at their ends; features: the word and its beginnings."""
    words = words_of(block)
    starts, ends = words.starts.copy(), words.ends.copy()
    data = np.append(block.data, np.uint8(0))
    plain = (data >= 48) & (data <= 57) | ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128)
    after = np.append(np.flatnonzero(plain), len(data))
    starts = np.minimum(after[np.searchsorted(after, starts)], ends)
    before = np.concatenate([[-1], np.flatnonzero(plain)])
    ends = np.maximum(before[np.searchsorted(before, ends) - 1] + 1, starts)
    values = block.data.astype(np.uint64)
    columns = [run_hashes(values, starts, ends)] if len(values) else [words.hashes]
    for size in PREFIXES:
        part = run_hashes(values, starts, np.minimum(starts + size, ends)) if len(values) else words.hashes
        columns.append(np.where(ends - starts > size, mixed(part + np.uint64(size)), columns[0]))
    first = np.searchsorted(words.rows, np.arange(block.rows))
    return Tokens(words.rows, np.arange(len(words.rows)) - first[words.rows], starts, ends, np.stack(columns), block.rows)


@dataclass
class Evidence:
    """Tokens with known features, in text order: row, place and features (the last stands for none)."""

    rows: np.ndarray
    places: np.ndarray
    features: np.ndarray
    lengths: np.ndarray


@dataclass
class ToxicSpanModel:
    """Feature hashes (sorted), their weights and a final 0, and the costs of entering and staying."""

    hashes: np.ndarray
    weights: np.ndarray
    entering: float = -4.0
    staying: float = -1.0

    def evidence(self, tokens: Tokens) -> tuple[Evidence, np.ndarray]:
        """The tokens that show a known feature, and their indices."""
        none = len(self.hashes)
        found = np.full(tokens.features.shape, none)
        if none:
            at = np.minimum(np.searchsorted(self.hashes, tokens.features), none - 1)
            found = np.where(self.hashes[at] == tokens.features, at, none)
        # A word no longer than a beginning is one feature, not several.
        found[1:][tokens.features[1:] == tokens.features[0]] = none
        at = np.flatnonzero((found != none).any(axis=0))
        lengths = np.bincount(tokens.rows, minlength=tokens.n_rows)
        return Evidence(tokens.rows[at], tokens.places[at], found[:, at].T, lengths), at

    def read(self, evidence: Evidence) -> tuple[np.ndarray, np.ndarray]:
        """P(toxic) of each token with evidence, and of each row that any of its tokens is."""
        own = self.weights[evidence.features].sum(axis=1)
        toxic, log_z = marginals(evidence, own, self.entering, self.staying)
        return toxic, -np.expm1(-log_z)


def _across(gaps: np.ndarray, staying: float) -> np.ndarray:
    """What so many tokens without evidence do to (clean, toxic): toxic may go on or end, but not begin."""
    stay = np.exp(staying)
    lasts = stay**gaps
    return np.stack([np.ones(len(gaps)), np.zeros(len(gaps)), (1 - lasts) / (1 - stay), lasts], axis=1).reshape(-1, 2, 2)


def marginals(evidence: Evidence, own: np.ndarray, entering: float, staying: float) -> tuple[np.ndarray, np.ndarray]:
    """P(toxic) of each token with evidence, and log Z of each row.

    The tagging without a toxic token has weight 1, so exp(-log Z) is its probability. The
    state before a text's first token is clean.
    """
    staying = min(staying, -0.05)
    move = np.exp(np.array([[0.0, entering], [0.0, staying]]))
    log_z = np.zeros(len(evidence.lengths))
    n = len(evidence.rows)
    if not n:
        return np.zeros(0), log_z
    new = np.ones(n, bool)
    new[1:] = evidence.rows[1:] != evidence.rows[:-1]
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, n))
    gaps = np.where(new, evidence.places, np.diff(evidence.places, prepend=0) - 1)
    tails = evidence.lengths[evidence.rows[starts]] - evidence.places[starts + counts - 1] - 1
    jump, out = _across(gaps, staying), _across(tails, staying)
    here = np.exp(np.column_stack([np.zeros(n), np.clip(own, -30, 30)]))
    step_in = np.einsum("nij,jk,nk->nik", jump, move, here)
    forward, backward = np.zeros((n, 2)), np.zeros((n, 2))
    state = np.tile([1.0, 0.0], (len(starts), 1))
    totals = np.zeros(n)
    for step in range(counts.max()):
        on = np.flatnonzero(counts > step)
        i = starts[on] + step
        message = np.einsum("ni,nij->nj", state[on], step_in[i])
        totals[i] = message.sum(axis=1)
        state[on] = forward[i] = message / totals[i, None]
    np.add.at(log_z, evidence.rows, np.log(totals))
    log_z[evidence.rows[starts]] += np.log(np.einsum("ni,nij->n", state, out))
    state = out.sum(axis=2)
    for step in range(counts.max() - 1, -1, -1):
        on = np.flatnonzero(counts > step)
        i = starts[on] + step
        backward[i] = state[on] / state[on].sum(axis=1, keepdims=True)
        state[on] = np.einsum("nij,nj->ni", step_in[i], backward[i])
    joint = forward * backward
    return joint[:, 1] / joint.sum(axis=1), np.maximum(log_z, 0)


def _fit(model: ToxicSpanModel, evidence: Evidence, toxic_document: np.ndarray, steps: int = 60) -> None:
    """Maximum likelihood of the documents' labels, lightly regularised."""
    costs = np.array([model.entering, model.staying])
    n, rate = len(toxic_document), 0.15
    mean, square = np.zeros(len(model.weights) + 2), np.zeros(len(model.weights) + 2)

    def loss(p: np.ndarray) -> float:
        log_z = marginals(evidence, model.weights[evidence.features].sum(axis=1), *p)[1]
        return np.mean(np.where(toxic_document, -np.log(-np.expm1(-log_z) + 1e-12), log_z)) + 1e-3 * np.square(p).sum()

    slope = np.zeros(2)
    for step in range(1, steps + 1):
        token, log_z = marginals(evidence, model.weights[evidence.features].sum(axis=1), *costs)
        # More evidence makes a toxic document likelier as far as it isn't sure yet, and a clean one less likely.
        push = np.where(toxic_document, -1 / (np.expm1(np.minimum(log_z, 50)) + 1e-6), 1.0)
        change = np.bincount(evidence.features.ravel(), np.repeat(token * push[evidence.rows], evidence.features.shape[1]), len(model.weights))
        if step % 5 == 1:
            slope = np.array([(loss(costs + h) - loss(costs - h)) / 2e-3 for h in 1e-3 * np.eye(2)])
        all_slopes = np.append((change + PRIOR * model.weights) / n, slope)
        mean += 0.1 * (all_slopes - mean)
        square += 0.01 * (all_slopes**2 - square)
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
        model.weights, costs = model.weights - move[:-2], costs - move[-2:]
        model.weights[-1] = 0
    model.entering, model.staying = costs.tolist()


def fit(labelled: DataFrame, max_sequences: int = 4_000) -> ToxicSpanModel | None:
    """Learns from ``labelled`` (doc_id, text, label); None if either label is missing.

    Features are counted over all its rows, and all that pass are known. Their weights are
    fitted to at most about ``max_sequences`` rows, of which only tokens with known features
    are gathered.
    """
    counts = dict(labelled.groupBy("label").agg(F.count(F.lit(1))).collect())
    clean, toxic = counts.get(0, 0), counts.get(1, 0)
    if not clean or not toxic:
        return None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy().astype(bool)
            for block in map(lowered, text_blocks(batch.column(0))):
                tokens = tokens_of(block)
                of_row = labels[block.first_row : block.first_row + block.rows]
                keys = np.unique((np.tile(tokens.rows, len(tokens.features)).astype(np.uint64) << np.uint64(48)) | (tokens.features.ravel() >> np.uint64(16)))
                in_toxic = of_row[(keys >> np.uint64(48)).astype(np.int64)]
                features, which = np.unique(keys & np.uint64(2**48 - 1), return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(features.astype(np.int64)), pa.array(np.bincount(which, in_toxic, len(features)).astype(np.int64)),
                     pa.array(np.bincount(which, ~in_toxic, len(features)).astype(np.int64))],
                    ["feature", "toxic", "clean"],
                )

    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    known = (
        labelled.select("text", "label").mapInArrow(count, "feature long, toxic long, clean long")
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= MIN_DOCS).select("feature", odds.alias("odds")).where(F.col("odds") >= MIN_LOG_ODDS).collect()
    )
    table = np.array([(r.feature, r.odds) for r in known], dtype=[("hash", np.uint64), ("odds", float)])
    table.sort(order="hash")
    model = ToxicSpanModel(table["hash"], np.append(table["odds"] / 2, 0.0))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in map(lowered, text_blocks(batch.column(0))):
                found, _ = model.evidence(_shortened(tokens_of(block)))
                ends = np.searchsorted(found.rows, np.arange(block.rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(block.first_row, block.rows), pa.array(found.lengths),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(found.places)),
                     pa.ListArray.from_arrays(pa.array(ends * found.features.shape[1]), pa.array(found.features.ravel()))],
                    ["label", "length", "places", "features"],
                )

    share = min(1.0, max_sequences / (clean + toxic))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("sequences")), F.lit(1_000_000)) <= int(share * 1_000_000))
    found = sample.select("text", F.col("label").cast("int")).mapInArrow(gather, "label int, length long, places array<long>, features array<long>").collect()
    if found:
        evidence = Evidence(
            np.repeat(np.arange(len(found)), [len(r.places) for r in found]),
            np.array([p for r in found for p in r.places], np.int64),
            np.array([f for r in found for f in r.features], np.int64).reshape(-1, 1 + len(PREFIXES)),
            np.array([r.length for r in found]),
        )
        _fit(model, evidence, np.array([r.label == 1 for r in found]))
    return model


def _shortened(tokens: Tokens) -> Tokens:
    """Features cut to the 48 bits that the counts use."""
    tokens.features >>= np.uint64(16)
    return tokens


SPANS = "array<struct<start:int,end:int,toxicity:double>>"


def toxic_spans(docs: DataFrame, labels: DataFrame, learn_from: Column, max_labelled: int = 200_000) -> DataFrame:
    """(doc_id, score, spans) for every row of ``docs`` (doc_id, text); 1 is surely toxic.

    ``spans`` lists tokens that are more likely toxic than not, as byte ranges of the text in
    UTF-8; ``score`` is the probability that any token is toxic. Learns from ``labels`` (doc_id, toxic 0 or 1) of documents for
    which ``learn_from``, a condition on doc_id, holds; null labels don't count. Above
    ``max_labelled`` such rows it learns from a share of them, chosen by a hash of doc_id.
    An empty or null text has the score of a text without evidence and no spans; repeated
    rows give one line each. Without labels of both kinds every score is 0.
    """
    rows = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text"))
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).where("label in (0, 1)").where(learn_from)
    share = max_labelled / max(max_labelled, known.count())
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    # At most about max_labelled ids, so they can be broadcast and the texts stay in place.
    texts = rows.join(F.broadcast(known), "doc_id")
    once = texts.groupBy(F.md5("text"), "label").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    # Each text once: the words of a much copied document are not common for that.
    model = fit(stored(texts.join(F.broadcast(once), "doc_id", "left_semi"), "labelled-texts"))
    if model is None:
        return rows.select("doc_id", F.lit(0.0).alias("score"), F.expr(f"cast(array() as {SPANS})").alias("spans"))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in map(lowered, text_blocks(batch.column(1))):
                tokens = _shortened(tokens_of(block))
                evidence, at = model.evidence(tokens)
                toxic, scores = model.read(evidence)
                marked = toxic >= 0.5
                row, token = evidence.rows[marked], at[marked]
                spans = pa.StructArray.from_arrays(
                    [pa.array((tokens.starts[token] - block.bounds[row]).astype(np.int32)),
                     pa.array((tokens.ends[token] - block.bounds[row]).astype(np.int32)), pa.array(toxic[marked])],
                    ["start", "end", "toxicity"],
                )
                ends = pa.array(np.searchsorted(row, np.arange(block.rows + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first_row, block.rows), pa.array(scores), pa.ListArray.from_arrays(ends, spans)],
                    ["doc_id", "score", "spans"],
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(tag, f"doc_id {kind}, score double, spans {SPANS}")
