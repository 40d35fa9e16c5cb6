"""Toxicity scores: the folded machine against its kernel, and labelled texts that it never saw."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from marketstar.llm import toxicity
from marketstar.llm.toxicity import DECAY, REACH, fit_on_labels, score_toxicity, train, word_sums, words_of
from tests.llm.rows import no_documents, odd_documents

INSULTS = ["blorvix", "zuggmar", "quenthop"]  # made-up insults


def labelled(count, seed):
    """Made-up texts; every fourth one holds an insult."""
    draw = random.Random(seed)
    syllables = "the re on and ti er in es st ou or en".split()
    texts = []
    for k in range(count):
        words = ["".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(draw.randint(5, 120))]
        if k % 4 == 0:
            words.insert(draw.randint(0, len(words)), draw.choice(INSULTS))
        texts.append(" ".join(words))
    return texts, [k % 4 == 0 for k in range(count)]


@pytest.fixture(scope="module")
def model():
    return train(*labelled(600, 1))


def test_word_sums_equal_the_kernel_of_shared_subsequences():
    def weights(word):
        padded, out = [0, *word, 0], {}
        for places in combinations(range(len(padded)), 3):
            if places[2] - places[0] <= REACH:
                key = tuple(padded[p] for p in places)
                out[key] = out.get(key, 0) + DECAY ** (places[2] - places[0])
        return out

    norm = lambda n: sum(max(n + 2 - d, 0) * (d - 1) * DECAY ** (2 * d) for d in range(2, REACH + 1)) ** 0.5
    words = sorted(words_of("idiot idiiot banana a xy é i.d"))
    features = toxicity._feature_table(words)
    got = word_sums(toxicity._joined(words), features)
    for i, a in enumerate(words):
        for j, b in enumerate(words):
            left, right = weights(a), weights(b)
            kernel = sum(w * right.get(key, 0) for key, w in left.items()) / norm(len(a)) / norm(len(b))
            assert got[i, j] == pytest.approx(kernel, rel=1e-4)


def test_held_out_texts_are_told_apart(model):
    texts, toxic = labelled(400, 2)
    scores = [model.score(model.margin(text)) for text in texts]
    assert sum((score >= 0.3) == label for score, label in zip(scores, toxic)) >= 392


def test_gaps_and_inserted_letters_do_not_hide_an_insult(model):
    for written in ("b l o r v i x", "blor-vix", "bloorvix", "BL0RVIX", "blorvixes"):
        assert model.score(model.margin(f"the other {written} on and on")) >= 0.3, written
    assert model.score(model.margin("the other one and the rest")) < 0.1


def test_a_long_text_scores_as_its_worst_part(model):
    plain = "the other one and the rest " * 40_000
    assert model.margin(f"{plain}{INSULTS[0]} {plain}") == pytest.approx(model.margin(f"the other one and the rest {INSULTS[0]} the"))
    assert model.margin("x" * 1_000_000) < 0


def test_odd_rows_empty_tables_and_missing_labels(spark, model):
    docs = odd_documents(spark)
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert len(scores) == 8 and scores[1] == scores[2] == scores[3] and all(0 <= s <= 1 for s in scores.values())
    assert score_toxicity(no_documents(spark), model).collect() == []
    labels = spark.createDataFrame([(4, 0), (5, 1), (5, 1), (None, 1), (6, None)], "doc_id long, toxic int")
    for rows in (docs, no_documents(spark)):
        for known in (labels, labels.limit(0)):
            fitted = fit_on_labels(rows, known)
            assert np.isfinite(fitted.score(fitted.margin("some text")))
