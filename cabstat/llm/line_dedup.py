"""Removing passages of whole lines that occur in several places of a corpus.

A document is a sequence of line ids, and a suffix begins at each of its lines. The suffixes
of the whole corpus are sorted by prefix doubling: a round takes the ranks of all suffixes by
their first h lines, pairs each with the rank h lines on, and sorts and numbers the distinct
pairs, which ranks the suffixes by their first 2h lines. A suffix whose pair is unique shares no
longer prefix with any other and drops out.

Suffixes with equal pairs are neighbours in that order with a common prefix: a longest-common-
prefix interval. A prefix of any length between h and 2h lines is compared in the same way, by
two ranks that overlap. The lengths that matter are those at which a run reaches the least
number of words worth removing, from a line forwards and from a line backwards: their
intervals cover exactly the maximal repeated runs of at least that size. The first copy in an
interval stays, and the lines of later copies go.

Pairs are counted before they are shuffled, so a line or passage that makes up much of the
corpus is no task of its own. No run that matters has more lines than ``min_words``, which
bounds the rounds to six for 50 words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstat.llm.store import stored
from cabstat.llm.text import run_hashes, text_blocks, words_of

MIN_WORDS = 50
LINES = "row long, doc_id long, text_id long, line int, id long, shortest int, longest int, deepest int"
SPACE = "".join(map(chr, range(33)))


def _lines(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """The lines that hold words, numbered from 0 in each text, if a run worth removing covers them.

    Runs worth removing that begin at a line have ``shortest`` to ``longest`` lines (0: none).
    A run of more than ``deepest`` lines, a power of two or 0, covers the line.
    """
    for batch in batches:
        for block in text_blocks(batch.column(3)):
            words = words_of(block)
            if not len(words.hashes):
                continue
            # Numbers lines through the block; a text's first line has a number of its own.
            number = np.searchsorted(np.flatnonzero(block.data == 10), words.starts) + words.rows
            new = np.ones(len(number), bool)
            new[1:] = number[1:] != number[:-1]
            at = np.append(np.flatnonzero(new), len(number))
            starts, ends = at[:-1], at[1:]
            text = words.rows[starts]
            n = len(starts)
            here = np.arange(n)
            full = np.searchsorted(ends, starts + min_words)  # the line that completes a run
            closed = full < n
            closed[closed] = text[full[closed]] == text[closed]
            upto = np.searchsorted(text, text, "right") - 1
            more = np.flatnonzero(closed[1:] & (text[1:] == text[:-1]))
            upto[more] = np.maximum(full[more], full[more + 1] - 1)
            shortest = np.where(closed, full - here + 1, 0)
            longest = np.where(closed, upto - here + 1, 0)
            deepest, length = np.full(n, -1), 0
            while (longer := longest > length).any():
                ended = np.bincount(upto[longer] + 1, minlength=n + 1)[:n]
                deepest[np.cumsum(longer - ended) > 0] = length
                length = max(1, 2 * length)
            kept = np.flatnonzero(deepest >= 0)
            source = pa.array(text[kept] + block.first_row)
            line = here - np.searchsorted(text, text)
            ids = run_hashes(words.hashes, starts, ends).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(k).take(source) for k in range(3)]
                + [pa.array(line[kept], pa.int32()), pa.array(ids[kept])]
                + [pa.array(x[kept], pa.int32()) for x in (shortest, longest, deepest)],
                ["row", "doc_id", "text_id", "line", "id", "shortest", "longest", "deepest"],
            )


def _ranked(prefixes: DataFrame) -> DataFrame:
    """Prefixes that occur more than once, with their rank in sorted order and their first copy."""
    pair = ["head", "tail", "length"]
    intervals = (
        prefixes.groupBy(*pair).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "line")).alias("first"))
        .where("n > 1").orderBy(*pair)
        .select(*pair, "first", F.monotonically_increasing_id().alias("rank"))
    )
    return stored(prefixes.join(intervals, pair).drop("head", "tail"), "line-ranks")


def _is_run(length: Column) -> Column:
    return length.between(F.col("shortest"), F.col("longest"))


def _doubled(ranked: DataFrame, length: int) -> DataFrame:
    """Prefixes of up to twice ``length`` lines, each as the ranks of its first and last ``length``."""
    following = Window.partitionBy("row").orderBy("line").rangeBetween(1, length)
    suffixes = ranked.where(F.col("length") == length).drop("length", "first")
    ahead = F.collect_list(F.struct((F.col("line") + length).alias("end"), F.col("rank").alias("tail"))).over(following)
    reach = lambda x: x["end"] - F.col("line")
    wanted = lambda x: _is_run(reach(x)) | ((reach(x) == 2 * length) & (F.col("deepest") >= 2 * length))
    return (
        suffixes.withColumn("ahead", ahead).withColumn("ahead", F.explode(F.filter("ahead", wanted)))
        .withColumn("length", reach(F.col("ahead"))).withColumn("tail", F.col("ahead.tail"))
        .withColumnRenamed("rank", "head").drop("ahead")
    )


def _text_id() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Later copies of repeated runs: (doc_id, text_id, first_line, last_line).

    Lines that hold words are counted from 0, and ``text_id`` is the text's ``xxhash64``. The first
    copy is the one in the smallest doc_id, and there the topmost; copies that overlap it belong to it.
    """
    rows = docs.where("doc_id is not null").select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        _text_id().alias("text_id"), F.col("text").cast("string").alias("text"),
    )
    lines = stored(rows.mapInArrow(lambda batches: _lines(batches, min_words), LINES), "lines")
    length, found = 1, []
    prefixes = lines.withColumnRenamed("id", "head").withColumns({"tail": F.lit(0).cast("long"), "length": F.lit(1)})
    while True:
        ranked = _ranked(prefixes)
        last = F.col("line") + F.col("length") - 1
        later = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("line") >= F.col("first.line") + F.col("length"))
        found.append(
            ranked.where(_is_run(F.col("length")) & later)
            .select("doc_id", "text_id", F.col("line").alias("first_line"), last.alias("last_line"))
        )
        if length >= min_words or ranked.where(F.col("length") == length).isEmpty():
            return reduce(DataFrame.unionAll, found)
        prefixes = _doubled(ranked, length)
        length *= 2


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = [], []
        for text, spans in zip(batch.column(1), batch.column(2)):
            text, spans = text.as_py(), spans.as_py()
            gone = 0
            if spans and text is not None:
                lines = text.split("\n")
                filled = np.array([line.strip(SPACE) != "" for line in lines])
                at = np.flatnonzero(filled)
                change = np.zeros(len(at) + 1, np.int64)
                for span in spans:
                    change[span["first_line"]] += 1
                    change[span["last_line"] + 1] -= 1
                drop = np.zeros(len(lines), bool)
                drop[at] = np.cumsum(change)[:-1] > 0
                blank = np.flatnonzero(~filled)
                after = np.searchsorted(at, blank)
                enclosed = (after > 0) & (after < len(at))
                drop[blank[enclosed]] = drop[at[after[enclosed] - 1]] & drop[at[after[enclosed]]]
                gone = int(drop.sum())
                text = "\n".join(line for line, out in zip(lines, drop) if not out)
            texts.append(text)
            removed.append(gone)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.string()), pa.array(removed, pa.int32())], ["rest", "text", "removed_lines"]
        )


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated passages cut out, and ``removed_lines``.

    A passage is a run of whole lines with at least ``min_words`` words in all that occurs
    more than once, in one document or in several. Its first copy stays. White space
    within a line makes no difference, and blank lines between removed lines go too. Every row
    is returned with all its columns, also one whose text is now empty; ``removed_lines`` of
    an earlier run is replaced. Null texts and rows with a null doc_id stay as they are. Rows that
    repeat both doc_id and text are treated alike: if one holds the first copy, all keep it.
    """
    docs = docs.drop("removed_lines")
    spans = repeated_runs(docs, min_words).groupBy("doc_id", "text_id").agg(
        F.collect_set(F.struct("first_line", "last_line")).alias("spans")
    )
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(
        F.col("doc_id").cast("long").alias("key"), _text_id().alias("text_key"), F.struct(*others).alias("rest"), F.col("text").cast("string").alias("text")
    )
    joined = rows.join(spans, (rows["key"] == spans["doc_id"]) & (rows["text_key"] == spans["text_id"]), "left").select("rest", "text", "spans")
    rest = joined.schema["rest"].dataType.simpleString()
    cut = joined.mapInArrow(_without_lines, f"rest {rest}, text string, removed_lines int")
    kept = [F.col("text") if c == "text" else F.col(f"rest.`{c}`") for c in docs.columns]
    return cut.select(*kept, F.col("removed_lines"))
