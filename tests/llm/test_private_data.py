"""Patterns against plain regular expressions, and repeats that only the field finds.

All names, addresses and numbers are made up for the tests.
"""

import random
import re
from hashlib import sha256

from cabstat.llm import jobs
from cabstat.llm.private_data import _passes_luhn, pattern_spans, personal_data

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([ -]?[0-9])+",
    r"\+[0-9][ ().0-9-]+[0-9]",
]


def by_plain_search(text):
    found = []
    for kind, pattern in enumerate(PLAIN):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            fits = [
                True, kind != 1 or all(int(p) <= 255 for p in match[0].split(".")),
                kind != 2 or 14 <= len(digits) <= 19 and _passes_luhn(digits), kind != 3 or 10 <= len(digits) <= 15,
            ]
            if all(fits):
                found.append((*match.span(), kind))
    return sorted(found, key=lambda s: (s[0], s[2]))


def test_patterns_equal_plain_search():
    chance = random.Random(1)
    parts = ["a", "é", "@", ".", "_", "-", " ", "+", "1", "255", "256", "4111111111111111", "a@b.c", "1.2.3.4", "+1 (017) 555-7713", "(", ")", "\n"]
    for _ in range(6000):
        text = "".join(chance.choices(parts, k=chance.randint(1, 14)))
        assert pattern_spans(text) == by_plain_search(text), text


def test_luhn():
    assert _passes_luhn("4111111111111111") and not _passes_luhn("4111111111111112") and _passes_luhn("0")


def test_very_long_runs_take_linear_time():
    for part in ("a", "1", "a.", "1.", "@", " ", "+1", "1 ", "(", "a@", "é"):
        pattern_spans(part * 300_000)


def written(n):
    return f"+1 ({n % 900 + 100}) 555-{n * 37 % 9000 + 1000}", f"555-{n * 37 % 9000 + 1000}"


def test_repeats_without_a_pattern_are_found(docs):
    rows = [(n, f"Call {written(n)[0]} today, or write to me.{n}@mail.example.com about item {n}. Again: {written(n)[0]}") for n in range(300)]
    rows += [(n, f"On page {n} of 4000 the year {1000 + n} comes up, with {n}% more in section 3.{n}.") for n in range(300, 600)]
    again = f"Ring {written(7)[0]}. As I said: {written(7)[1]}! Was it {written(7)[1]}? In 1999 it was 12."
    rows += [(1000, again), (1001, None), (1002, ""), (1003, "x" * 300_000), (1000, again)]
    found = [(r.doc_id, r.spans) for r in personal_data(docs(rows)).collect()]
    assert sorted(i for i, _ in found) == sorted(i for i, _ in rows)
    spans = dict(found)
    at = [m.start() for m in re.finditer("555", again)]
    assert [(s.kind, s.start) for s in spans[1000]] == [("phone", 5), ("phone", at[1]), ("phone", at[2])]
    assert [s.end - s.start for s in spans[1000]][1:] == [8, 8]
    assert not any(spans[n] for n in [*range(300, 600), 1001, 1002, 1003])
    assert all(len(spans[n]) == 3 for n in range(300))


def test_nothing_to_learn_from(docs):
    assert personal_data(docs([])).count() == 0
    assert [r.spans for r in personal_data(docs([(1, "In 1999"), (2, "none")])).collect()] == [[], []]


def test_counts_and_digests_of_a_table(spark, docs, scratch):
    text = "é a@b.example and 1.2.3.4, +1 (017) 555-7713"
    docs([(1, text), (2, None)]).write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: tuple(r)[1:] for r in jobs.personal_data(spark, scratch).collect()}
    spans = "email:2:13,ip:18:25,phone:27:44"
    assert rows == {1: (1, 1, 0, 1, sha256(spans.encode()).hexdigest(), spans), 2: (0, 0, 0, 0, sha256(b"").hexdigest(), "")}
