"""Finds personal data by patterns, and repeats of it that no pattern knows.

Patterns find e-mail addresses, IP addresses, card and phone numbers. A conditional random
field then labels all other tokens that hold a digit or an @ sign. Neighbouring tokens share
a potential, and so do distant tokens with the same digits or the same user name: a number
written in full once is known again where its country code or a separator is missing. Loopy
message passing makes the labels of a document agree. The field is learned from what the
patterns found, with each token's own look hidden half of the time, so that it has to listen
to its neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstat.llm.store import stored

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)  # label of other tokens
LABELS = NONE + 1
ABSENT = LABELS  # in place of a neighbour's label

LOCAL = "A-Za-z0-9._%+-"
EMAIL = re.compile(f"[{LOCAL}]++@[A-Za-z0-9-]++(?:[.][A-Za-z0-9-]++)++")
# Within a run of such characters only its beginning can start an address.
EMAIL_AT_RUN = re.compile(f"(?<![{LOCAL}]){EMAIL.pattern}")
IP = re.compile("(?<![0-9])[0-9]++[.][0-9]++[.][0-9]++[.][0-9]++")
CARD = re.compile("[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
DIGITS = re.compile("[0-9]+")
EDGE = "\"'`.,;:!?%&$#*|<>=[]{}"


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of everything that the patterns find, in order."""
    found = []
    end = 0
    while match := EMAIL.match(text, end) or EMAIL_AT_RUN.search(text, end):
        end = match.end()
        found.append((match.start(), end, 0))
    for match in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in match[0].split(".")):
            found.append((*match.span(), 1))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = "".join(DIGITS.findall(match[0]))
            if 14 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((*match.span(), 2))
    for match in PHONE.finditer(text):
        if 10 <= sum(map(len, DIGITS.findall(match[0]))) <= 15:
            found.append((*match.span(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def _look(token: str, digits: str) -> int:
    """How a token looks, as one number below LOOKS: its digits, signs and checks."""
    n = len(digits)
    size = sum(n > limit for limit in (0, 3, 6, 7, 9, 13, 19))
    signs = ("@" in token, token[0] == "+", token[0] == "(", "-" in token, any(c.isalpha() for c in token), 14 <= n <= 19 and _passes_luhn(digits))
    return (size * 5 + min(4, token.count("."))) * 64 + sum(on << k for k, on in enumerate(signs))


LOOKS = 8 * 5 * 64
# Characters of a number that is written in parts; what is longer is several numbers.
LONGEST_NUMBER = 24


def _tokens(text: str, spans: list[tuple[int, int, int]]) -> list[tuple]:
    """(start, end, label, look, key, follows) of the tokens that may be personal data.

    Tokens with one key are taken for the same thing, 0 for none. ``follows``: only white
    space lies between the token and the one before it.
    """
    found, at, last = [], 0, -1
    reach: list[tuple[int, int, int]] = []
    for match in TOKEN.finditer(text):
        token = match[0].strip(EDGE)
        if not token:
            continue
        start = match.start() + match[0].index(token)
        end = start + len(token)
        while at < len(spans) and spans[at][0] < end:
            reach.append(spans[at])
            at += 1
        reach = [s for s in reach if s[1] > start]
        label = reach[0][2] if reach else NONE
        digits = "".join(DIGITS.findall(token))
        same = token[: token.index("@")].lower() + "@" if "@" in token[1:] else digits[-7:] if len(digits) >= 4 else ""
        found.append((start, end, label, _look(token, digits), crc32(same.encode()) + 1 if same else 0, last >= 0 and not text[last:start].strip()))
        last = end
    return found


TOKENS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("label", pa.int32()), ("look", pa.int32()), ("key", pa.int64()), ("follows", pa.bool_())]))
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32())]))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, tokens = [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            found = pattern_spans(text)
            spans.append([dict(zip(("start", "end", "kind"), s)) for s in found])
            tokens.append([dict(zip(("start", "end", "label", "look", "key", "follows"), t)) for t in _tokens(text, found)])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, SPANS), pa.array(tokens, TOKENS)], ["doc_id", "found", "tokens"])


@dataclass
class Graph:
    """Tokens of many documents, with links between neighbours and between repeats."""

    rows: np.ndarray
    fields: dict[str, np.ndarray]
    chain: np.ndarray
    skip: np.ndarray

    @staticmethod
    def of(tokens: pa.ListArray) -> Graph:
        flat = tokens.flatten()
        fields = {name: flat.field(name).to_numpy(zero_copy_only=False) for name in ("start", "end", "label", "look", "key", "follows")}
        rows = np.repeat(np.arange(len(tokens)), np.diff(tokens.offsets.to_numpy()))
        second = np.flatnonzero(fields["follows"])
        # Each repeat is linked to the one before it: all are connected by as many links as there are repeats.
        order = np.lexsort((fields["start"], fields["key"], rows))
        key = fields["key"][order]
        again = np.flatnonzero((key[1:] == key[:-1]) & (key[1:] != 0) & (rows[order][1:] == rows[order][:-1]))
        return Graph(rows, fields, np.stack([second - 1, second]), np.stack([order[again], order[again + 1]]))


def _patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often tokens of each label and look stand beside which labels.

    A token without a label that repeats a labelled one is unknown: it teaches nothing.
    """
    for batch in batches:
        graph = Graph.of(batch.column(0))
        key, label = graph.fields["key"], graph.fields["label"]
        _, thing = np.unique(np.stack([graph.rows, key]), axis=1, return_inverse=True)
        unknown = (label == NONE) & (key != 0) & (np.bincount(thing.ravel(), label != NONE) > 0)[thing.ravel()]
        label = np.where(unknown, ABSENT, label)
        around = np.full((4, len(label)), ABSENT)
        for k, links in ((0, graph.chain), (2, graph.skip)):
            around[k, links[1]], around[k + 1, links[0]] = label[links[0]], label[links[1]]
        pattern = np.vstack([label, graph.fields["look"], around])[:, ~unknown].astype(np.int32)
        kinds, counts = np.unique(pattern, axis=1, return_counts=True)
        yield pa.RecordBatch.from_arrays([*map(pa.array, kinds), pa.array(counts, pa.int64())], PATTERN + ["n"])


PATTERN = ["label", "look", "before", "after", "earlier", "later"]


@dataclass
class Field:
    """Log potentials: of a token's look, of neighbours (first, second), and of repeats (symmetric)."""

    look: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @staticmethod
    def fitted(patterns: np.ndarray, counts: np.ndarray, steps: int = 400) -> Field:
        """Maximum pseudo-likelihood: each label is predicted from the look and the labels around it."""
        label, look, before, after, earlier, later = patterns
        truth, weight = np.eye(LABELS)[label], (counts / counts.sum())[:, None]
        # One row and column more, always 0, for absent neighbours. The last look stands for a hidden one.
        sizes = (LOOKS + 1, LABELS), (LABELS + 1, LABELS + 1), (LABELS + 1, LABELS + 1)
        values, means, squares = ([np.zeros(s) for s in sizes] for _ in range(3))
        for step in range(1, steps + 1):
            slopes = [1e-5 * v for v in values]
            for shown in (look, np.full(len(look), LOOKS)):
                looks, chain, skip = values
                score = looks[shown] + chain[before, :LABELS] + chain[:LABELS, after].T + skip[earlier, :LABELS] + skip[later, :LABELS]
                chance = np.exp(score - score.max(axis=1, keepdims=True))
                off = weight * (chance / chance.sum(axis=1, keepdims=True) - truth) / 2
                np.add.at(slopes[0], shown, off)
                np.add.at(slopes[1][:, :LABELS], before, off)
                np.add.at(slopes[1].T[:, :LABELS], after, off)
                for other in (earlier, later):
                    np.add.at(slopes[2][:, :LABELS], other, off)
            slopes[2] = (slopes[2] + slopes[2].T) / 2
            for slope in slopes[1:]:
                slope[ABSENT] = slope[:, ABSENT] = 0
            for value, slope, mean, square in zip(values, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                value -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return Field(values[0][:LOOKS], values[1][:LABELS, :LABELS], values[2][:LABELS, :LABELS])

    def marginals(self, graph: Graph, rounds: int = 12) -> np.ndarray:
        """P(label) of each token. What the patterns found is given."""
        label = graph.fields["label"]
        own = self.look[graph.fields["look"]] - self.look[graph.fields["look"]].max(axis=1, keepdims=True, initial=-1e9)
        own = np.where((label == NONE)[:, None], np.exp(own), np.eye(LABELS)[label])
        source = np.concatenate([graph.chain[0], graph.chain[1], graph.skip[0], graph.skip[1]])
        target = np.concatenate([graph.chain[1], graph.chain[0], graph.skip[1], graph.skip[0]])
        n, m = graph.chain.shape[1], graph.skip.shape[1]
        back = np.concatenate([np.arange(n) + n, np.arange(n), np.arange(m) + 2 * n + m, np.arange(m) + 2 * n])
        potentials = np.exp(np.stack([self.chain, self.chain.T, self.skip]))
        kind = np.repeat([0, 1, 2], [n, n, 2 * m])
        messages = np.full((len(source), LABELS), 1 / LABELS)

        def belief() -> np.ndarray:
            total = np.log(own + 1e-30)
            np.add.at(total, target, np.log(messages))
            return total

        for _ in range(rounds):
            out = belief()[source] - np.log(messages[back])
            out = np.exp(out - out.max(axis=1, keepdims=True, initial=-1e9))
            fresh = np.empty_like(messages)
            for k in range(3):
                fresh[kind == k] = out[kind == k] @ potentials[k]
            messages = (messages + fresh / fresh.sum(axis=1, keepdims=True)) / 2 + 1e-12
        total = belief()
        total = np.exp(total - total.max(axis=1, keepdims=True, initial=-1e9))
        return total / total.sum(axis=1, keepdims=True)


def personal_data(docs: DataFrame, min_probability: float = 0.9, max_patterns: int = 100_000) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text); repeated rows give one line each.

    ``spans`` lists kind (email, ip, card or phone), start, end and probability in order of
    start and kind; offsets count code points, ends are exclusive. Probability is 1 for what
    the patterns found; the field adds tokens from ``min_probability`` on, the parts of a
    number as one span. It is learned from all documents, counted by what tokens look like and
    what stands around them; above ``max_patterns`` such cases the rarest are not learned
    from. Null and empty texts have no spans. Without any pattern's find nothing is added.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    token = "struct<start:int,end:int,label:int,look:int,key:long,follows:boolean>"
    read = stored(
        docs.select("doc_id", F.col("text").cast("string")).mapInArrow(_read, f"doc_id {kind}, found array<struct<start:int,end:int,kind:int>>, tokens array<{token}>"),
        "personal-data-tokens",
    )
    seen = (
        read.where(F.size("tokens") > 0).select("tokens").mapInArrow(_patterns, ", ".join(f"{c} int" for c in PATTERN) + ", n long")
        .groupBy(*PATTERN).agg(F.sum("n").alias("n")).orderBy(F.desc("n"), *PATTERN).limit(max_patterns).collect()
    )
    table = np.array([tuple(r) for r in seen], np.int64).reshape(-1, len(PATTERN) + 1).T
    field = Field.fitted(table[:-1], table[-1].astype(float)) if (table[0] != NONE).any() else None

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[(s["start"], s["end"], s["kind"], 1.0) for s in found] for found in batch.column(1).to_pylist()]
            graph = Graph.of(batch.column(2))
            if field is not None and len(graph.rows):
                chance = field.marginals(graph)
                best = chance.argmax(axis=1)
                sure = chance.max(axis=1)
                added = np.flatnonzero((graph.fields["label"] == NONE) & (best != NONE) & (sure >= min_probability))
                last = -2
                for i in added.tolist():
                    row, end = spans[graph.rows[i]], int(graph.fields["end"][i])
                    if i == last + 1 and best[i] == best[last] and graph.fields["follows"][i] and end - row[-1][0] <= LONGEST_NUMBER:
                        row[-1] = (row[-1][0], end, row[-1][2], min(row[-1][3], float(sure[i])))
                    else:
                        row.append((int(graph.fields["start"][i]), end, int(best[i]), float(sure[i])))
                    last = i
            rows = [[{"kind": KINDS[k], "start": a, "end": b, "probability": p} for a, b, k, p in sorted(row, key=lambda s: (s[0], s[2]))] for row in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, FOUND)], ["doc_id", "spans"])

    return read.mapInArrow(label, f"doc_id {kind}, spans array<struct<kind:string,start:int,end:int,probability:double>>")


FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))
