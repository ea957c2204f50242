import hashlib
from collections import defaultdict

import pytest

from cabstat.llm import exact_dedup
from cabstat.llm.exact_dedup import exact_groups
from cabstat.llm.store import stored


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("keep, best", [("largest", max), ("smallest", min)])
def test_groups_match_a_dictionary(docs, keep, best):
    hot = [(i, "The SAME text") for i in range(100, 400)]
    rows = hot + [(1, "É"), (2, "é"), (3, None), (4, ""), (5, "a"), (6, "A"), (7, "a "), (8, "x" * 50_000), (9, "X" * 50_000)]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[lowered(text)].append(doc_id)
    expected = {
        (d, best(groups[lowered(t)]), len(groups[lowered(t)]), d == best(groups[lowered(t)]), hashlib.sha256(lowered(t).encode()).hexdigest())
        for d, t in rows
    }
    found = exact_groups(docs(rows), keep).collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == expected


def test_repeated_and_missing_ids(docs):
    found = exact_groups(docs([(1, "a"), (1, "a"), (None, "a"), (None, "b")])).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in found) == [
        (0, 0, 1, True), (0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True)
    ]
    assert exact_groups(docs([])).count() == 0


def test_only_hot_texts_are_merged_across_runs(spark, docs, monkeypatch):
    kept = {}
    monkeypatch.setattr(exact_dedup, "stored", lambda df, name: kept.setdefault(name, stored(df, name)))
    rows = [(i, f"text {i % 500}") for i in range(1500)] + [(10_000 + i, "hot") for i in range(900)]
    found = exact_groups(docs(rows)).groupBy("group_size").count().collect()
    assert {tuple(r) for r in found} == {(3, 1500), (900, 900)}
    runs = kept["sorted-contents"]
    # Neighbours alone found all groups of three; the hot text lay in several runs.
    assert runs.where("group_size = 3 and first_of_hot_run is null").count() == 1500
    assert runs.where("first_of_hot_run").count() > 10
