"""Held-out accuracy of the trained scores on the labelled documents, and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabstat.llm import jobs
from cabstat.llm.quality import isotonic, quality_scores
from cabstat.llm.toxicity import Evidence, ToxicSpanModel, marginals, toxic_spans
from tests.conftest import tables_dir


def held_out(spark, scores, label):
    labels = spark.read.parquet(f"{tables_dir('sf0.1')}/labels.parquet")
    rows = scores.where("held_out").join(labels, "doc_id").select("score", "predicted", label).collect()
    score, predicted, truth = map(np.array, zip(*rows))
    above = (score[truth == 1][:, None] > score[truth == 0]).mean() + (score[truth == 1][:, None] == score[truth == 0]).mean() / 2
    right = ((predicted == 1) & (truth == 1)).sum()
    return above, 2 * right / (predicted.sum() + truth.sum())


def test_quality_on_held_out_documents(spark):
    area, f1 = held_out(spark, jobs.quality_scores(spark, tables_dir("sf0.1")), "quality")
    assert area > 0.99 and f1 > 0.98


def test_toxicity_on_held_out_documents(spark):
    area, f1 = held_out(spark, jobs.toxicity_scores(spark, tables_dir("sf0.1")), "toxic")
    assert area > 0.94 and f1 > 0.85


@pytest.mark.parametrize("score, label", [(quality_scores, "quality"), (toxic_spans, "toxic")])
def test_odd_rows(spark, docs, score, label):
    good, bad = "plain words in a row, as people write.", "LOUD!! $$$ idiot idiot"
    rows = [(i, f"{(good, bad)[i % 2]} {i}") for i in range(60)] + [(1, bad), (None, good), (70, None), (71, ""), (72, "long " * 40_000)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(70, None)], f"doc_id long, {label} int")
    found = score(docs(rows), labels, F.col("doc_id") < 40).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    by_id = {r.doc_id: r.score for r in found}
    assert by_id[51] > by_id[50] and by_id[70] == by_id[71]
    assert score(docs([]), labels, F.lit(True)).count() == 0
    assert len({r.score for r in score(docs(rows), labels.limit(0), F.lit(True)).collect()}) == 1


def test_marginals_match_enumeration():
    entering, staying, lengths = -1.2, -0.4, np.array([5, 3, 4])
    own = np.array([2.0, 3.0, 1.5])
    evidence = Evidence(np.array([0, 0, 2]), np.array([1, 2, 3]), np.zeros((3, 1), int), lengths)
    shown = {(r, p): o for r, p, o in zip(evidence.rows, evidence.places, own)}
    expected, log_z = [], []
    for row, n in enumerate(lengths):
        paths = np.array(np.meshgrid(*[[0, 1]] * n)).reshape(n, -1).T
        energy = np.array([
            sum(
                s * ((staying if before else entering if (row, i) in shown else -np.inf) + shown.get((row, i), 0)) if s else 0
                for i, (before, s) in enumerate(zip([0, *path], path))
            )
            for path in paths
        ])
        chance = np.exp(energy)
        log_z.append(np.log(chance.sum()))
        expected += [chance[paths[:, p] == 1].sum() / chance.sum() for r, p in shown if r == row]
    found, sums = marginals(evidence, own, entering, staying)
    assert np.allclose(found, expected) and np.allclose(sums, log_z)


def test_a_doubtful_word_is_toxic_only_beside_clear_ones():
    model = ToxicSpanModel(np.array([1, 2], np.uint64), np.array([6.0, 1.5, 0.0]), entering=-3.0, staying=-0.5)
    clear, doubtful = [0, 2, 2, 2], [1, 2, 2, 2]
    evidence = Evidence(np.array([0, 0, 1]), np.array([3, 4, 4]), np.array([clear, doubtful, doubtful]), np.array([9, 9]))
    toxic, documents = model.read(evidence)
    assert toxic[1] > 0.5 > toxic[2] and documents[0] > 0.9 and documents[1] < 0.5


def test_spans_point_into_the_original_text(spark, docs):
    rows = [(i, f"Plain words {i}, as people write." if i % 2 else f"You utter FOOL {i}!") for i in range(80)]
    text = "İ \u212a É said: «fool», Fool!"
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(80)], "doc_id long, toxic int")
    (found,) = toxic_spans(docs([*rows, (100, text)]), labels, F.lit(True)).where("doc_id = 100").collect()
    assert [text.encode()[s.start : s.end].decode() for s in found.spans][-1] == "Fool" and found.score > 0.5


def test_isotonic_pools_decreasing_neighbours():
    positions, values = isotonic(np.arange(4.0), np.array([0.0, 0.8, 0.4, 1.0]), np.array([1, 1, 3, 1]))
    assert np.allclose(positions, [0, 1.75, 3]) and np.allclose(values, [0, 0.5, 1])
