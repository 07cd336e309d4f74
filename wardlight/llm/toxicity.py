"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The SVM is trained on sentences, but a labelled text may be one sentence or a whole document.
Every sentence of a clean text is clean, but a toxic text may be mostly harmless, so its toxic
sentences are found as in multiple-instance learning (Andrews et al., 2002): Spark selects each
text's highest-margin sentences under the current model, and the model is refitted on them.

A sentence's margin is a sum over its words, so scoring evaluates the kernel once per distinct word.
Logistic calibration converts the margins of all a text's sentences into its score.
"""

import random
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.batches import WordCache, map_texts, cache_per_worker
from wardlight.llm.sentences import Sentences
from wardlight.llm.string_kernel import Landmarks, fit_logistic, fit_svm, sigmoid
from wardlight.scratch import materialize_with_metrics

THRESHOLD = 0.7
TEXTS_PER_LABEL = 3000
# Landmarks: seed words typical of toxic texts, and clean words that the kernel confuses with them.
SUSPECT_LANDMARKS, CLEAN_LANDMARKS = 192, 128
# Minimum weighted coverage gain for a seed word, and the weight decay for each text it covers.
MIN_GAIN, STILL_UNEXPLAINED = 0.3, 0.6
TRAINING_PASSES = 2
SENTENCES_PER_TEXT = 2
# Margin violation costs for a labelled sentence and for a misspelled copy of a toxic one.
COST, MISSPELLED_COST = 10.0, 5.0


def _compute_text_features(sentences: Sentences, margins: np.ndarray) -> np.ndarray:
    """Compute each text's maximum, total and length-normalized sentence toxicity features."""
    toxicity = np.clip((margins + 1) / 2, 0, 1)
    peak = np.zeros(sentences.texts)
    np.maximum.at(peak, sentences.text, toxicity)
    total = np.bincount(sentences.text, toxicity**2, sentences.texts)
    length = np.bincount(sentences.text, minlength=sentences.texts)
    return np.column_stack(
        [peak, np.sqrt(np.minimum(total, 3)), np.sqrt(total / (length + 1))]
    )


def _build_word_score_cache(
    landmarks: tuple[str, ...], coefficients: tuple[float, ...]
) -> WordCache:
    index = Landmarks(landmarks)
    weights = np.array(coefficients)
    # Quantize to multiples of 2**-16 so sums are exact and margins don't depend on summation order.
    return WordCache(
        lambda words: np.round(index.weighted_sums(words, weights) * 2**16) / 2**16,
        pa.float32(),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. Fields are plain values, JSON-serializable via `dataclasses.asdict`."""

    landmarks: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = ()
    bias: float = 0.0
    calibration: tuple[float, ...] = ()

    def _per_text(
        self,
        spark: SparkSession,
        func: Callable[[Sentences, np.ndarray], Sequence],
        return_type: str,
    ) -> Column:
        """Return a column with the per-text results of `func(sentences, margins)`."""
        get_cache = cache_per_worker(
            spark, _build_word_score_cache, self.landmarks, self.coefficients
        )
        bias = self.bias

        def process_batch(texts: pa.BinaryArray) -> Sequence:
            sentences = Sentences(texts)
            word_scores = get_cache().of_distinct(sentences.vocabulary).to_numpy()
            return func(sentences, sentences.sums(word_scores) + bias)

        return map_texts(F.col("text"), process_batch, return_type)

    def _score(self, spark: SparkSession) -> Column:
        if not self.landmarks:
            return F.lit(0.5)
        *slopes, intercept = self.calibration

        def score(sentences: Sentences, margins: np.ndarray) -> np.ndarray:
            return sigmoid(
                (_compute_text_features(sentences, margins) * slopes).sum(axis=1)
                + intercept
            )

        return self._per_text(spark, score, "DOUBLE")

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add `score` (0 to 1) and `predicted` (1 or 0) to every row, including duplicates.

        The score depends only on the row's full text. An empty or null text scores like one with
        no toxic words. An untrained model scores every row 0.5.
        """
        scored_df = docs.withColumn("score", self._score(docs.sparkSession))
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, unchanged."""
        return docs.filter(self._score(docs.sparkSession) < threshold)


def _sample_by_label(
    docs: DataFrame, labels: DataFrame, texts_per_label: int
) -> DataFrame:
    """Return a (doc_id, toxic, text) sample, stratified by label and selected by doc_id hash."""
    labelled_df = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    toxic_df, clean_df = (
        labelled_df.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(texts_per_label)
        for label in (True, False)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(toxic_df.union(clean_df)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .repartition(min(docs.sparkSession.sparkContext.defaultParallelism, 16))
    )


def _candidates(sample_df: DataFrame, class_ratio: float) -> list[Row]:
    """Return the words most associated with toxicity as (word, toxic text keys, 0-1 confidence)."""
    words = map_texts(
        F.col("text"), lambda texts: Sentences(texts).words_by_text(), "ARRAY<STRING>"
    )
    toxic_count = F.size("texts")
    # Expected number of toxic texts containing the word if it were equally common in both classes.
    expected_count = (F.col("in_clean") + 0.5) * class_ratio
    return (
        sample_df.select(
            "toxic",
            F.xxhash64("text").alias("text_key"),
            F.explode(words).alias("word"),
        )
        .groupBy("word")
        .agg(
            F.collect_set(F.when(F.col("toxic"), F.col("text_key"))).alias("texts"),
            F.count_if(~F.col("toxic")).alias("in_clean"),
        )
        .filter(toxic_count > 4 * F.col("in_clean") * class_ratio)
        .withColumn("confidence", toxic_count / (toxic_count + 4 * expected_count + 1))
        .orderBy(F.desc(toxic_count * F.col("confidence")), "word")
        .select("word", F.sort_array("texts"), "confidence")
        .take(32 * SUSPECT_LANDMARKS)
    )


def _select_seed_words(candidates: Sequence[tuple]) -> dict[str, float]:
    """Greedily select words that cover the toxic texts, and return each with its confidence.

    Each selected word down-weights the texts that contain it. This excludes harmless rare words
    that merely co-occur with a toxic one.
    """
    if not candidates:
        return {}
    words, text_keys, confidences = zip(*candidates)
    word_idx = np.repeat(np.arange(len(words)), list(map(len, text_keys)))
    text_idx = np.unique(np.concatenate(text_keys), return_inverse=True)[1]
    word_weights = np.array(confidences) ** 4
    text_weights = np.ones(text_idx.max() + 1)
    seeds = {}
    while len(seeds) < SUSPECT_LANDMARKS:
        gains = word_weights * np.bincount(word_idx, text_weights[text_idx])
        best = int(np.argmax(gains))
        if seeds and gains[best] < MIN_GAIN:
            break
        seeds[words[best]] = confidences[best]
        text_weights[text_idx[word_idx == best]] *= STILL_UNEXPLAINED
        word_weights[best] = 0
    return seeds


def _build_initial_model(seeds: dict[str, float]) -> ToxicityModel:
    """Build a model in which each seed word raises the margin in proportion to its confidence."""
    words = tuple(seeds)
    kernel = Landmarks(words).kernel(words) + 0.01 * np.eye(len(words))
    coefficients = np.linalg.solve(kernel, 2 * np.array(list(seeds.values())))
    return ToxicityModel(words, tuple(coefficients.tolist()), bias=-1.5)


def _pseudo_label_sentences(
    sample_df: DataFrame, model: ToxicityModel
) -> tuple[set, set]:
    """Pseudo-label each text's highest-margin sentences and return the (toxic, clean) sets."""

    def select_top_sentences(
        sentences: Sentences, margins: np.ndarray
    ) -> list[list[tuple]]:
        order = np.lexsort((-margins, sentences.text))
        rank = np.arange(len(order)) - np.searchsorted(sentences.text, sentences.text)
        top_by_text: list[list[tuple]] = [[] for _ in range(sentences.texts)]
        for idx in order[rank < SENTENCES_PER_TEXT]:
            top_by_text[sentences.text[idx]].append(
                (margins[idx], sentences.words_of(idx))
            )
        return top_by_text

    top_sentences = model._per_text(
        sample_df.sparkSession,
        select_top_sentences,
        "ARRAY<STRUCT<margin: DOUBLE, words: ARRAY<STRING>>>",
    )
    toxic, clean = set(), set()
    for is_toxic, sentences in sample_df.select("toxic", top_sentences).collect():
        for rank, (margin, words) in enumerate(sentences):
            if not is_toxic:
                clean.add(tuple(words))
            elif rank == 0 or margin > 0:
                toxic.add(tuple(words))
    return toxic, clean


def _refit(
    model: ToxicityModel, seeds: Collection[str], toxic: list[tuple], clean: list[tuple]
) -> ToxicityModel:
    """Refit the SVM on labelled sentences, augmenting toxic ones by inserting a character."""
    vocabulary = sorted(set(chain(*toxic, *clean)))
    scores = Landmarks(model.landmarks).weighted_sums(
        vocabulary, np.array(model.coefficients)
    )
    get_score = dict(zip(vocabulary, scores.tolist())).get
    word_losses = Counter(chain(*clean))
    for word in word_losses:
        word_losses[word] *= max(get_score(word), 0) ** 2
    retained = [word for word in model.landmarks if word not in seeds]
    added = [
        word for word, _ in word_losses.most_common(CLEAN_LANDMARKS // TRAINING_PASSES)
    ]
    landmarks = Landmarks(
        list(dict.fromkeys(filter(None, [*seeds, *retained, *added])))
    )

    rng = random.Random(0)
    misspelled = []
    for words in toxic:
        top_word = max(words, key=get_score)
        pos = rng.randint(1, max(len(top_word) - 1, 1))
        typo = top_word[:pos] + rng.choice((top_word[pos - 1], "x")) + top_word[pos:]
        misspelled.append([typo if word == top_word else word for word in words])

    sizes = len(toxic), len(misspelled), len(clean)
    whitening = landmarks.whitening().astype(np.float32)
    weights, bias = fit_svm(
        landmarks.sentence_kernel([*toxic, *misspelled, *clean]) @ whitening,
        signs=np.repeat([1, 1, -1], sizes),
        costs=np.repeat([COST, MISSPELLED_COST, COST], sizes),
    )
    return ToxicityModel(
        tuple(landmarks.words), tuple((whitening @ weights).tolist()), bias
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, texts_per_label: int = TEXTS_PER_LABEL
) -> ToxicityModel:
    """Fit a toxicity model on the texts that `labels` (doc_id, toxic) marks as 1 or 0.

    At most `texts_per_label` texts per label are sampled by hash. They stay on executors; only a
    few short sentences of each are collected. Null labels and ids are ignored, an id with both
    labels is toxic, and an id with several texts uses the lexicographic maximum. Returns an
    untrained model if either class is missing or no word discriminates between them.
    """
    sample_df, counts = materialize_with_metrics(
        _sample_by_label(docs, labels, texts_per_label),
        "labelled",
        toxic=F.count_if("toxic"),
    )
    n_clean = counts["rows"] - counts["toxic"]
    seeds = (
        _select_seed_words(_candidates(sample_df, counts["toxic"] / n_clean))
        if n_clean
        else {}
    )
    if not seeds:
        return ToxicityModel()

    model, clean = _build_initial_model(seeds), set()
    for _ in range(TRAINING_PASSES):
        toxic, hard_negatives = _pseudo_label_sentences(sample_df, model)
        clean |= hard_negatives
        model = _refit(model, seeds, sorted(toxic), sorted(clean))

    features_col = model._per_text(
        docs.sparkSession,
        lambda *args: _compute_text_features(*args).tolist(),
        "ARRAY<DOUBLE>",
    )
    targets, features = zip(*sorted(sample_df.select("toxic", features_col).collect()))
    calibration = fit_logistic(np.array(features), np.array(targets), penalty=0.5)
    return replace(model, calibration=tuple(calibration.tolist()))
