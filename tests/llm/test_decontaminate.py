import random

import regex

from cabstat.llm.decontaminate import contained_items, without_contaminated


def shingles(text):
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_containment_matches_brute_force(spark, docs):
    r = random.Random(2)
    word = lambda: f"é{r.randrange(3000)}"
    items = [(i, " ".join(word() for _ in range(r.choice([5, 14, 40, 60, 300])))) for i in range(30)]
    items += [(90, "too short"), (91, None), (92, items[0][1])]
    rows = []
    for i in range(80):
        words = [word() for _ in range(r.choice([3, 100, 2000]))]
        if i % 2:
            leak = r.choice(items[:30])[1].split()
            cut = r.choice([0, 0, len(leak) // 10, len(leak) // 2])
            words[50:50] = leak[cut:]
        text = " ".join(words)
        rows.append((i, text.upper().replace(" ", ", ") if i % 3 else text))
    rows += [(100, None), (101, ""), (None, items[3][1]), (1, rows[1][1])]
    expected = {}
    for d, text in rows:
        for i, item in items:
            if d is not None and shingles(item):
                share = len(shingles(item) & shingles(text)) / len(shingles(item))
                if share >= 0.8:
                    expected[d, i] = round(share, 9)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contained_items(docs(rows), benchmark).collect()
    assert {(x.doc_id, x.item_id): round(x.containment, 9) for x in found} == expected and len(found) == len(expected)
    clean = without_contaminated(docs(rows), benchmark)
    dirty = {d for d, _ in expected}
    assert sorted(str(x.doc_id) for x in clean.collect()) == sorted(str(d) for d, _ in rows if d not in dirty)
    assert contained_items(docs([]), benchmark).count() == 0
    assert contained_items(docs(rows), benchmark.limit(0)).count() == 0
