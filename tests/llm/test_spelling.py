"""Near words, forms and roots against comparing all pairs."""

import random

import pytest

from cabstat.llm import spelling
from cabstat.llm.spelling import spelling_variants, word_runs


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_all_pairs(counts, times):
    found, forms = {}, {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in counts if one_edit(word, w))
        if near and -near[0][0] >= times * n:
            forms[word] = near[0][1]
        found[word] = (n, len(near), forms.get(word), counts[forms[word]] if word in forms else None)
    for word in found:
        root = word
        while root in forms:
            root = forms[root]
        found[word] += (root,)
    return found


@pytest.mark.parametrize("tile", [32_768, 40])
def test_equals_comparing_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE_WORDS", tile)
    monkeypatch.setattr(spelling, "LANES", 500)
    chance = random.Random(3)
    words = {"".join(chance.choices("abé", k=chance.randint(1, 8))) for _ in range(700)} | {"x" * 900, "x" * 899, "日本語", "日本"}
    counts = {w: chance.choice([1, 2, 3, 20, 30, 250]) for w in words}
    rows = spark.createDataFrame([(w, n) for w, n in counts.items()], "word string, times int")
    found = spelling_variants(rows.selectExpr("word", "explode(sequence(1, times)) as i")).collect()
    kept = {w: n for w, n in counts.items() if n >= 2}
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == by_all_pairs(kept, 10)
    assert len(found) == len(kept)


def test_words_of_odd_texts(docs):
    rows = docs([(1, "Éclair ÉCLAIR, don't STOPPING\nnow"), (2, None), (3, ""), (4, "42 – !")])
    assert sorted(r.word for r in word_runs(rows, 4).collect()) == ["stopping", "Éclair", "Éclair"]


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([(None,)], "word string")).count() == 0
