"""Test the toxicity model on held-out text, and its kernel and solver against reference results.

The insults and the surrounding sentences are synthetic test data.
"""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, values
from wardlight.llm import toxicity
from wardlight.llm.string_kernel import DECAY, DEGREE, MAX_GAP, Landmarks, fit_svm
from wardlight.llm.toxicity import ToxicityModel, fit_toxicity

INSULTS = ["blockhead", "nitwit", "dimwit", "scoundrel", "buffoon", "idiot"]
WORDS = ["idiot", "idxiot", "banana", "bananas", "a", "überall", "世界"]


def reference_kernel(left, right):
    def vectorize(word):
        padded, weights = f"^{word}$", Counter()
        for a, b, c in combinations(range(len(padded)), 3):
            if max(b - a, c - b) <= MAX_GAP + 1:
                weights[padded[a], padded[b], padded[c]] += DECAY ** (c - a - 2)
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    return (
        sum(w * vectorize(right).get(key, 0) for key, w in vectorize(left).items())
        ** DEGREE
    )


def test_kernel_matches_brute_force_subsequence_enumeration():
    expected = [
        [reference_kernel(word, landmark) for landmark in WORDS[:4]] for word in WORDS
    ]
    assert Landmarks(WORDS[:4]).kernel(WORDS) == pytest.approx(np.array(expected))


def test_nystrom_features_reproduce_kernel_for_sentences_of_landmarks():
    landmarks = Landmarks(WORDS)
    sentences = [WORDS[:3], WORDS[1:5], WORDS[3:]]
    features = landmarks.sentence_kernel(sentences) @ landmarks.whitening()
    expected = [
        [
            sum(reference_kernel(a, b) for a in left for b in right)
            for right in sentences
        ]
        for left in sentences
    ]
    assert features @ features.T == pytest.approx(np.array(expected), abs=1e-4)


def test_svm_solver_converges_to_optimum():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(300, 5))
    labels = np.sign(features[:, 0] + rng.normal(size=300) - 0.5)
    weights, bias = fit_svm(features, labels, np.full(300, 2.0))
    dual_coef = 2.0 * labels * np.maximum(1 - labels * (features @ weights + bias), 0)
    assert (
        weights == pytest.approx(features.T @ dual_coef, abs=0.1)
        and abs(dual_coef.sum()) < 0.1
    )


def insulting(seed, words=60, spell=str):
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(1 + words // 40):
        tokens.insert(rng.randrange(len(tokens)), spell(rng.choice(INSULTS)))
    return " ".join(tokens)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id BIGINT, toxic INT")


@pytest.fixture(scope="module")
def model(session):
    """Train a model on labelled sentences and documents, including edge-case rows and labels."""
    rows = [
        (100 + n, (insulting if n % 4 == 0 else prose)(n, 8 if n % 3 else 90))
        for n in range(600)
    ]
    labels = [(100 + n, int(n % 4 == 0)) for n in range(600)]
    labels += [(0, 0), (1, 0), (4, None), (None, 1), (51, 0), (100, 0), (9999, 1)]
    docs = with_clashing_columns(make_documents_df(session, [*rows, *EDGE_CASE_ROWS]))
    return fit_toxicity(docs, make_labels_df(session, labels))


def test_classifies_held_out_texts_including_obfuscated_insults(spark, model):
    obfuscators = {
        "plain": str.upper,
        "dotted": ".".join,
        "spaced": " ".join,
        "starred": lambda word: f"{word[:2]}*{word[2:]}",
        "inserted": lambda word: f"{word[:3]}q{word[3:]}",
        "stretched": lambda word: word[:-1] + word[-2:],
    }
    texts_by_kind = {
        kind: [insulting(seed, 30, obfuscate) for seed in range(1000, 1060)]
        for kind, obfuscate in obfuscators.items()
    }
    texts_by_kind["clean"] = [prose(seed, seed % 300) for seed in range(1000, 1400)]
    rows = [(kind, text) for kind, texts in texts_by_kind.items() for text in texts]
    scored_df = model.score(spark.createDataFrame(rows, "kind STRING, text STRING"))
    toxic_rates = dict(scored_df.groupBy("kind").avg("predicted").collect())
    assert toxic_rates.pop("clean") == 0
    assert min(toxic_rates.values()) >= 0.9, toxic_rates


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    rows = [*EDGE_CASE_ROWS, (99, f"{prose(1, 20_000)} {insulting(1, 200)}")]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    scored_rows = model.score(docs).select("doc_id", "score", "predicted").collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [row.doc_id for row in scored_rows if row.predicted] == [99]
    non_toxic_df = model.drop_toxic(docs)
    assert non_toxic_df.columns == docs.columns
    assert_same_rows(non_toxic_df.select("doc_id", "text").collect(), EDGE_CASE_ROWS)
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_sample_size_is_bounded_with_duplicate_rows(spark):
    docs = make_documents_df(spark, [(n % 40, prose(n % 40)) for n in range(400)])
    sample_df = toxicity._sample_by_label(
        docs, make_labels_df(spark, [(n, n % 2) for n in range(80)]), 5
    )
    assert values(sample_df.groupBy("toxic").count()) == [(False, 5), (True, 5)]


def test_model_flags_nothing_when_training_data_lacks_a_class(spark):
    docs = make_documents_df(spark, [(1, insulting(1)), (2, None)])
    assert fit_toxicity(docs, make_labels_df(spark, [(1, 1)])) == ToxicityModel()
    assert (
        fit_toxicity(make_documents_df(spark, []), make_labels_df(spark, []))
        == ToxicityModel()
    )
    assert values(ToxicityModel().score(docs), "score", "predicted") == [(0.5, 0)] * 2
