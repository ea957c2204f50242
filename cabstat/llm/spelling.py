"""Groups spelling variants: words one letter apart, led to their most frequent form.

Two words with one edit between them share their first or their last half, so words are
compared in groups with a common half. In a group, every (position, letter) has a bitset of
the words with that letter there. A word is compared with 64 others at once: bitsets follow
which of them agree with it so far without an error, or with one letter replaced, added or
missing. Only each word's number of near words and its best one leave a group, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstat.llm.store import stored

WORD = "[A-Za-zÀ-ÿ]+"
TILE_WORDS = 32_768
LANES = 1 << 18
FOUND = "word string, n_near long, form struct<minus_n:long,word:string>"


def word_runs(docs: DataFrame, min_length: int) -> DataFrame:
    """(doc_id, word) for every run of at least so many Latin letters, A-Z in lower case."""
    lower = F.translate(F.col("text").cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))
    return docs.select("doc_id", F.explode(F.filter(words, lambda w: F.length(w) >= min_length)).alias("word"))


def _in_halves(words: DataFrame) -> DataFrame:
    """Each word under the keys of its halves; groups too large for a task are dealt as tiles.

    Class c compares words of length c with each other and with those of length c + 1.
    ``asks`` and ``listed``: whether the row is compared with others, or others with it.
    """
    size = F.length("word")
    classes = words.withColumn("class", F.explode(F.array_distinct(F.array(size, F.greatest(size - 1, F.lit(0))))))
    half = F.col("class").cast("string"), F.floor(F.col("class") / 2).cast("int")
    sides = F.array(
        F.concat(half[0], F.lit("<"), F.left("word", half[1])), F.concat(half[0], F.lit(">"), F.right("word", half[1]))
    )
    keyed = classes.select("word", "n", "class", F.explode(sides).alias("key"))
    tiles = F.ceil(F.col("size") / TILE_WORDS).cast("int")
    large = stored(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > TILE_WORDS).select("key", tiles.alias("tiles")), "large-word-groups")
    tile = F.pmod(F.xxhash64("word"), F.col("tiles")).cast("string")
    other = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda i: i.cast("string"))
    place = lambda a, b, asks: F.struct(F.concat_ws(",", F.lit(""), a, b).alias("tile"), F.lit(asks).alias("asks"), F.lit(not asks).alias("listed"))
    dealt = F.concat(F.transform(other, lambda i: place(tile, i, True)), F.transform(other, lambda i: place(i, tile, False)))
    alone = F.array(F.struct(F.lit("").alias("tile"), F.lit(True).alias("asks"), F.lit(True).alias("listed")))
    return (
        keyed.join(large, "key", "left")
        .select("word", "n", "class", "key", F.explode(F.when(F.col("tiles").isNull(), alone).otherwise(dealt)).alias("t"))
        .select(F.concat("key", "t.tile").alias("key"), "class", F.contains("key", F.lit(">")).alias("last_half"), "t.asks", "t.listed", "word", "n")
    )


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by their first column, joined and cut anew where its value changes."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        ends = pc.run_end_encode(batch.column(0)).run_ends
        start = ends[-2].as_py() if len(ends) > 1 else 0
        if held and batch.column(0)[0] != held[-1].column(0)[0]:
            yield pa.Table.from_batches(held)
            held = []
        if start:
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def near_pairs(letters: np.ndarray, groups: np.ndarray, asks: np.ndarray, listed: np.ndarray, shared: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (a, b) of rows in one group with exactly one edit between them, a asking, b listed.

    ``letters`` has a row of codes per word, 0 past its end; words differ by one letter in
    length at most. ``groups`` is sorted. Pairs whose first ``shared`` letters agree are left
    out; with -1, none are.
    """
    width, alphabet = letters.shape[1], int(letters.max(initial=0)) + 1
    lengths = (letters != 0).sum(axis=1)
    rows = np.flatnonzero(listed)
    place = np.arange(len(rows)) - np.searchsorted(groups[rows], groups[rows])
    first = place % 64 == 0
    set_of, set_start, set_group = np.cumsum(first) - 1, np.flatnonzero(first), groups[rows[first]]
    bit = np.uint64(1) << (place % 64).astype(np.uint64)
    asking = np.flatnonzero(asks)
    low = np.searchsorted(set_group, groups[asking], "left")
    counts = np.searchsorted(set_group, groups[asking], "right") - low
    before = np.concatenate([[0], np.cumsum(counts)])
    lanes = max(1, min(LANES, (1 << 24) // alphabet))
    begin = 0
    while begin < len(asking):
        end = max(begin + 1, int(np.searchsorted(before, before[begin] + lanes, "right")) - 1)
        many = counts[begin:end]
        a = np.repeat(asking[begin:end], many)
        s = np.arange(before[begin], before[end]) - np.repeat(before[begin:end] - low[begin:end], many)
        begin = end
        if not len(a):
            continue
        base, top = s.min(), s.max() + 1
        mine = slice(set_start[base], set_start[top] if top < len(set_start) else len(rows))
        s -= base

        def having(position: int) -> np.ndarray:
            """For each (set, letter), the words with that letter at the position."""
            held = np.zeros((top - base) * alphabet, np.uint64)
            if 0 <= position < width:
                np.bitwise_or.at(held, (set_of[mine] - base) * alphabet + letters[rows[mine], position], bit[mine])
            return held

        exact = np.bitwise_or.reduceat(bit[mine], set_start[base:top] - set_start[base])[s]
        replaced, added, missing, known = (np.zeros(len(a), np.uint64) for _ in range(4))
        last, here = having(-1), having(0)
        for position in range(width):
            after = having(position + 1)
            if position == shared:
                known = exact
            letter = letters[a, position]
            at, on = s * alphabet + letter, letter != 0
            same = here[at]
            missing = np.where(on, missing & last[at] | exact, missing)
            added = np.where(on, (added | exact) & after[at], added)
            replaced = np.where(on, replaced & same | exact & ~same, replaced)
            exact = np.where(on, exact & same, exact)
            last, here = here, after
        # What still agrees may have one more letter at its end.
        for state, change in ((replaced, 0), (added | exact, 1), (missing, -1)):
            state = state & ~known
            hit = np.flatnonzero(state)
            for part in np.array_split(hit, len(hit) // 65_536 + 1):
                row, place_in_set = np.nonzero(np.unpackbits(state[part].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
                one, other = a[part[row]], rows[set_start[base + s[part[row]]] + place_in_set]
                fits = lengths[other] == lengths[one] + change
                yield one[fits], other[fits]


def _letters(words: pa.ChunkedArray) -> np.ndarray:
    """A row of small codes for the letters of each word, 0 past its end."""
    text = np.array(words.to_pylist(), dtype=str)
    points = text.view(np.uint32).reshape(len(text), -1) if text.dtype.itemsize else np.zeros((len(text), 1), np.uint32)
    known, codes = np.unique(points, return_inverse=True)
    return codes.reshape(points.shape) + int(known[0] != 0)


def _near_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_groups(batches):
        kinds = pc.add(pc.multiply(table["class"], 2), table["last_half"].cast(pa.int32()))
        for kind in pc.unique(kinds).to_pylist():
            part = table.filter(pc.equal(kinds, kind)).combine_chunks()
            size, last_half = divmod(kind, 2)
            ends = pc.run_end_encode(part["key"].chunk(0)).run_ends.to_numpy()
            groups = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
            letters = _letters(part["word"])
            longer = pc.utf8_length(part["word"]).to_numpy() > size
            asks, listed = (part[c].to_numpy() for c in ("asks", "listed"))
            for one, other in near_pairs(letters, groups, asks, listed, size // 2 if last_half else -1):
                keep = ~(longer[one] & longer[other])  # these meet in the next class
                if not keep.any():
                    continue
                pairs = pa.table({"row": one[keep], "n": part["n"].take(pa.array(other[keep])), "word": part["word"].take(pa.array(other[keep]))})
                pairs = pairs.sort_by([("row", "ascending"), ("n", "descending"), ("word", "ascending")])
                row, at, counts = np.unique(pairs["row"].to_numpy(), return_index=True, return_counts=True)
                best = pairs.take(pa.array(at)).combine_chunks()
                form = pa.StructArray.from_arrays([pc.negate(best["n"]).combine_chunks(), best["word"].combine_chunks()], ["minus_n", "word"])
                word = part["word"].take(pa.array(row)).combine_chunks()
                yield pa.RecordBatch.from_arrays([word, pa.array(counts, pa.int64()), form], ["word", "n_near", "form"])


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): each word led from form to form to the last one. Each pass doubles the steps."""
    while True:
        forms = stored(forms, "word-roots")
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if forms.join(further, "root", "left_semi").isEmpty():
            return forms
        forms = forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, min_count: int = 2, times: int = 10) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every word that occurs ``min_count`` times.

    ``words`` has a row for each occurrence (word). Two words are near with exactly one letter
    inserted, deleted or replaced. A word's form is its most frequent near word (of equals the
    first in code-point order) if that is at least ``times`` as frequent; its root is the end
    of the chain of forms. Words without near ones have n_near 0, no form, and themselves as
    root. Null words don't count; an empty table gives an empty one.
    """
    counted = words.where("word is not null").groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    counted = stored(counted, "word-counts")
    groups = _in_halves(counted).repartition("key").sortWithinPartitions("key")
    near = groups.mapInArrow(_near_in_groups, FOUND).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("form").alias("form"))
    found = counted.join(near, "word", "left")
    better = -F.col("form.minus_n") >= F.col("n") * times
    found = stored(
        found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(better, F.col("form.word")).alias("form"), F.when(better, -F.col("form.minus_n")).alias("form_n")),
        "word-forms",
    )
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
