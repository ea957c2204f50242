import random

from cabstat.llm.line_dedup import _ranked, without_repeated_lines


def brute_force(rows, least):
    """Cuts every run of lines of at least ``least`` words that occurred before."""
    first = {}
    lines = {d: (t or "").split("\n") for d, t in rows}
    runs = []
    for d in sorted(lines):
        filled = [i for i, line in enumerate(lines[d]) if line.split()]
        for i in range(len(filled)):
            for j in range(i, len(filled)):
                run = tuple(tuple(lines[d][k].split()) for k in filled[i : j + 1])
                if sum(map(len, run)) >= least:
                    first.setdefault(run, (d, filled[i], filled[j]))
                    runs.append((d, filled[i], filled[j], run))
    gone = {d: set() for d in lines}
    for d, start, end, run in runs:
        d0, _, end0 = first[run]
        if d != d0 or start > end0:
            gone[d] |= {i for i in range(start, end + 1) if lines[d][i].split()}
    for d, texts in lines.items():  # blank lines between cut lines go too
        filled = [i for i, line in enumerate(texts) if line.split()]
        for i, j in zip(filled, filled[1:]):
            if {i, j} <= gone[d]:
                gone[d] |= set(range(i, j))
    return {d: "\n".join(line for i, line in enumerate(lines[d]) if i not in gone[d]) for d in lines}


def test_cuts_what_brute_force_cuts(docs):
    r = random.Random(3)
    pool = [" ".join(f"w{r.randrange(99)}" for _ in range(r.choice([1, 3, 8, 30]))) for _ in range(12)] + ["", "  "]
    rows = [(i, "\n".join(r.choice(pool) for _ in range(r.choice([1, 4, 12])))) for i in range(60)]
    passage = "\n".join(pool[k] for k in (1, 5, 2, 7, 3))
    rows += [(100 + i, f"own line {i}\n{passage}\nlast {i}") for i in range(20)]
    found = {x.doc_id: x.text for x in without_repeated_lines(docs(rows), 10).collect()}
    assert found == brute_force(rows, 10)


def test_first_copy_stays_and_short_lines_stay(docs):
    long = " ".join(f"word{i}" for i in range(50))
    rows = [(2, f"a\n{long}\nb"), (1, f"{long}\nAll rights reserved."), (3, "All rights reserved."), (4, None), (None, long), (5, "")]
    found = without_repeated_lines(docs(rows))
    assert found.columns == ["doc_id", "text", "note", "removed_lines"]
    assert sorted(((r.doc_id or 0, r.text, r.removed_lines) for r in found.collect())) == sorted(
        [(0, long, 0), (1, f"{long}\nAll rights reserved.", 0), (2, "a\nb", 1), (3, "All rights reserved.", 0), (4, None, 0), (5, "", 0)],
    )
    assert without_repeated_lines(docs([])).count() == 0


def test_a_line_repeated_in_one_text(docs):
    long = " ".join(f"word{i}" for i in range(60))
    assert without_repeated_lines(docs([(1, "\n".join([long] * 5))])).first().text == long


def test_running_it_again_changes_nothing(docs):
    long = " ".join(f"word{i}" for i in range(60))
    once = without_repeated_lines(docs([(1, long), (2, f"a\n{long}")]))
    again = without_repeated_lines(once)
    assert again.columns == once.columns
    assert {(r.doc_id, r.text, r.removed_lines) for r in again.collect()} == {(1, long, 0), (2, "a", 0)}


def test_rows_that_share_an_id_are_cut_by_their_own_text(docs):
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(1, long), (2, f"a\n{long}"), (2, "b\nkept"), (2, f"a\n{long}"), (1, long)]
    found = [(r.doc_id, r.text) for r in without_repeated_lines(docs(rows)).collect()]
    assert sorted(found) == [(1, long), (1, long), (2, "a"), (2, "a"), (2, "b\nkept")]


def test_a_passage_of_many_short_lines(docs):
    passage = "\n".join(f"w{i % 7} x{i // 7}" if i % 3 else f"w{i}" for i in range(45))
    rows = [(i, f"own {i}\n{passage}\nend {i}") for i in range(40)]
    found = {r.doc_id: r.text for r in without_repeated_lines(docs(rows)).collect()}
    assert found == {0: rows[0][1]} | {i: f"own {i}\nend {i}" for i in range(1, 40)}


def test_ranks_follow_the_sorted_suffixes(docs):
    """Suffixes that still share a prefix are numbered in the order of their line ids."""
    prefixes = docs([]).sparkSession.createDataFrame(
        [(1, 0, 7, 9, 2), (2, 0, 7, 9, 2), (1, 3, 7, 8, 2), (3, 1, 7, 8, 2), (4, 0, -5, 9, 2), (4, 5, -5, 9, 2), (5, 0, 1, 1, 2)],
        "doc_id long, line int, head long, tail long, length int",
    )
    found = sorted(_ranked(prefixes).collect(), key=lambda r: (r["rank"], r.doc_id, r.line))
    assert [(r.doc_id, r.line) for r in found] == [(4, 0), (4, 5), (1, 3), (3, 1), (1, 0), (2, 0)]
    assert len({r["rank"] for r in found}) == 3
