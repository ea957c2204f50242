import random

import numpy as np
import pytest

from cabstat.llm import near_dedup
from cabstat.llm.components import components
from cabstat.llm.near_dedup import near_duplicate_classes, probability_signatures
from cabstat.llm.store import stored


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force_classes(rows):
    sets, root = {d: shingles(t) for d, t in rows}, {d: d for d, _ in rows}
    texts = dict(rows)

    def top(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and ((texts[a] or "") == (texts[b] or "") or shared and shared / len(sets[a] | sets[b]) >= 0.8):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {d: top(d) for d in root}


def edited(random_, words, edits):
    """Made-up near copies: some words of an invented text replaced."""
    words = list(words)
    for at in random_.sample(range(len(words)), edits):
        words[at] = f"new{random_.random():.6f}"
    return " ".join(words)


def test_classes_match_brute_force(docs):
    r = random.Random(5)
    rows, n = [], 0
    for _ in range(25):
        base = [f"w{r.randrange(900)}" for _ in range(r.choice([30, 150, 600]))]
        for copy in range(r.choice([1, 2, 6])):
            rows.append((n := n + 1, edited(r, base, copy * len(base) // 200)))
    rows += [(900, rows[3][1]), (901, None), (902, ""), (903, "two words"), (904, "Two  words"), (905, rows[0][1].upper())]
    found = {x.doc_id: x.class_id for x in near_duplicate_classes(docs(rows)).collect()}
    assert found == brute_force_classes(rows)


def test_near_copies_among_documents_of_one_template(docs):
    # Made-up texts: all share a template, strangers at 0.71 and partners at 0.83.
    r = random.Random(8)
    template, rows = [f"t{i}" for i in range(240)], []
    for n in range(200):
        own, new = [f"own{n}x{i}" for i in range(49)], [f"new{n}x{i}" for i in range(27)]
        rows += [" ".join(template + own), " ".join(template + own[:22] + new)]
    r.shuffle(rows)
    rows = list(enumerate(rows))
    found = {x.doc_id: x.class_id for x in near_duplicate_classes(docs(rows)).collect()}
    assert len(set(found.values())) == 200
    assert found == brute_force_classes(rows)


def test_blocks_of_a_large_bucket_all_meet(docs, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 7)
    test_near_copies_among_documents_of_one_template(docs)


def test_repeated_words_do_not_hide_a_near_copy(docs):
    # Made-up texts: each copy ends in a phrase of 60 new words, said 100 times.
    rows = []
    for n in range(30):
        text = [f"w{n}x{i}" for i in range(304)]
        rows += [(2 * n, " ".join(text)), (2 * n + 1, " ".join(text + [f"again{n}x{i}" for i in range(60)] * 100))]
    found = {x.doc_id: x.class_id for x in near_duplicate_classes(docs(rows)).collect()}
    assert found == brute_force_classes(rows) == {d: d - d % 2 for d in range(60)}


def test_signatures_estimate_probability_jaccard():
    r = np.random.default_rng(1)
    ids = r.integers(0, 2**48, 300, dtype=np.uint64)
    a, b = r.uniform(0.5, 3, 300) * (np.arange(300) < 250), r.uniform(0.5, 3, 300) * (np.arange(300) >= 50)
    pairs = [(a, 0), (b, 1)]
    signatures = probability_signatures(
        np.concatenate([ids[w > 0] for w, _ in pairs]), np.concatenate([np.full((w > 0).sum(), row) for w, row in pairs]),
        np.concatenate([w[w > 0] for w, _ in pairs]), 2, 4000,
    )
    exact = sum(
        1 / np.maximum(a / a[d], b / b[d]).sum() for d in range(300) if a[d] and b[d]
    )
    assert abs((signatures[0] == signatures[1]).mean() - exact) < 0.03


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 200)] + [(7, 7)]
    found = {r.id: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 200)}


def test_rows_without_id_and_no_rows(docs):
    assert [tuple(r) for r in near_duplicate_classes(docs([(None, "a"), (4, "a"), (4, "a")])).collect()] == [(4, 4, 2)] * 2
    assert near_duplicate_classes(docs([])).count() == 0


@pytest.mark.parametrize("strays", [5, 60])
def test_work_grows_with_a_class_not_with_its_square(spark, monkeypatch, strays):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 25)
    dealt = {}

    def kept(df, name):
        dealt[name] = stored(df, name)
        return dealt[name]

    monkeypatch.setattr(near_dedup, "stored", kept)
    counts = []
    for n in (400, 800):
        # One class of n texts, and others of one text each; the last of them is like the class.
        rows = [(i, f"one text of the large class, which is number {i % 7}") for i in range(n)]
        rows += [(10_000 + i, f"stray {i} " * 9) for i in range(strays)] + [(20_000, rows[3][1]), (30_000, "outer")]
        members = spark.createDataFrame([(a, 0 if a < 10_000 else a, [1]) for a, _ in rows], "a long, root long, buckets array<long>")
        links = near_dedup.links_between_classes(spark.createDataFrame(rows, "doc_id long, text string"), members, 0.8)
        assert {tuple(r) for r in links.collect()} == {(20_000, 0)}
        counts.append(dealt["blocks"].count())
    assert counts[1] < 2.2 * counts[0]
