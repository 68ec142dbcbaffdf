import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import attention
from tallyhouse.llm.arrays import offsets_of
from tallyhouse.llm.documents import select_keyed_texts
from tallyhouse.llm.language_model import (
    LanguageModel,
    ModelShape,
    TrainingSchedule,
    score_documents,
    iter_window_batches,
)
from tallyhouse.llm.queries import (
    WORD_TOKENIZER,
    is_held_out,
    read_table,
    vocabulary_path,
)
from tallyhouse.llm.unigram import unigram_scores
from tests.llm.corpus import make_docs_df, edge_case_corpus, results

SYMBOLS = 8


def make_repeated_sequences(rng, num_sequences):
    """Generate sequences of four random symbols followed by the same four, which only attention can predict."""
    return [bytes(rng.choices(range(SYMBOLS), k=4) * 2) for _ in range(num_sequences)]


@pytest.fixture(scope="module")
def model(spark):
    train_df = spark.createDataFrame(
        pa.table(
            {"ids": make_repeated_sequences(Random(0), 60_000), "number": range(60_000)}
        )
    )
    train_df = train_df.withColumn(
        "stage", TrainingSchedule().stage(F.col("number"))
    ).repartition(2)
    return LanguageModel.fit(
        train_df,
        np.arange(SYMBOLS),
        ModelShape(context=12, overlap=6),
        TrainingSchedule(batch_tokens=384),
    )


@pytest.fixture
def weights():
    rng = np.random.default_rng(0)
    initial_weights = attention.init_weights(
        vocabulary=7, context=5, width=4, class_shares=np.full(3, 1 / 3), seed=0
    )
    return {
        name: rng.normal(0, 0.7, array.shape) for name, array in initial_weights.items()
    }


def reference_unigram_scores(docs, train_docs):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), "end"]

    counts = Counter(token for _, text in train_docs for token in tokenize(text))
    total = counts.total()
    for doc_id, text in docs:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), total, round(
            score, 4
        )


def test_gradients_match_finite_differences(weights):
    rng = np.random.default_rng(1)
    tokens = rng.integers(0, 6, (3, 5))
    classes = rng.integers(0, 3, (3, 4))
    loss_mask = rng.random(classes.shape) < 0.8
    grads, embedding_rows = attention.gradients(weights, tokens, classes, loss_mask)
    for name, array in weights.items():
        step = rng.normal(0, 1e-6, array.shape)
        log_probs_plus, log_probs_minus = (
            attention.log2_probabilities({**weights, name: array + s}, tokens, classes)
            for s in (step, -step)
        )
        analytic_delta = (
            grads[name] * (step[embedding_rows] if name == "embedding" else step)
        ).sum()
        assert (log_probs_minus - log_probs_plus)[
            loss_mask
        ].mean() / 2 == pytest.approx(analytic_delta, rel=1e-4)


def test_attention_is_causal(weights):
    tokens = np.array([[1, 2, 3, 4, 5], [1, 2, 6, 4, 5]])
    original, perturbed = attention.log2_probabilities(
        weights, tokens, np.ones((2, 4), int)
    )
    assert np.isclose(original, perturbed).tolist() == [True, False, False, False]


@pytest.mark.parametrize("scale", [1, 30], ids=["usual weights", "huge weights"])
def test_class_probabilities_sum_to_one(weights, scale):
    scaled_weights = {name: array * scale for name, array in weights.items()}
    tokens = np.array([[1, 2, 3, 4, 5]] * 3)
    log_probs = attention.log2_probabilities(
        scaled_weights, tokens, np.arange(3).repeat(5).reshape(3, 5)
    )
    assert np.exp2(log_probs).sum(axis=0) == pytest.approx(1)


@pytest.mark.parametrize("overlap", [0, 3, 7])
def test_overlapping_windows_count_each_token_once_with_correct_context(overlap):
    sequences = [
        [*range(100 * size + 1, 100 * size + size), 0]
        for size in (1, 2, 7, 8, 9, 13, 14, 40)
    ]
    actual = []
    for batch in iter_window_batches(
        np.concatenate(sequences),
        offsets_of(list(map(len, sequences))),
        8,
        overlap,
        batch_tokens=18,
    ):
        for window, pos in zip(*np.nonzero(batch.counted)):
            actual.append(
                [
                    *batch.tokens[window, pos : pos + overlap + 1],
                    batch.following[window, pos],
                ]
            )
    padded = ([0] * (overlap + 1) + seq for seq in sequences)
    assert actual == [
        seq[start : start + overlap + 2]
        for seq in padded
        for start in range(len(seq) - overlap - 1)
    ]


def test_distributed_training_learns_to_attend_to_earlier_tokens(model):
    scores = model.score(pa.array(make_repeated_sequences(Random(1), 200)))
    assert -5 * math.log10(SYMBOLS) < scores.mean() < -3.9 * math.log10(SYMBOLS)


def test_batched_scores_match_individual_scores(model):
    sequences = pa.array(
        [
            bytes(Random(size).choices(range(SYMBOLS), k=size))
            for size in (0, 1, 11, 12, 50)
        ]
    )
    individual_scores = [
        model.score(sequences[row : row + 1])[0] for row in range(len(sequences))
    ]
    assert model.score(sequences, batch_tokens=18) == pytest.approx(
        individual_scores, rel=1e-4
    )


@pytest.mark.parametrize("most_common_words", [1, 500])
def test_unigram_scores_are_exact_for_any_broadcast_size(spark, most_common_words):
    docs = edge_case_corpus()
    texts_df, train_df = (
        select_keyed_texts(make_docs_df(spark, rows)) for rows in (docs, docs[:60])
    )
    actual = unigram_scores(texts_df, train_df, most_common_words).collect()
    assert Counter(
        (row.doc.id, *row[1:4], round(row.base_score, 4)) for row in actual
    ) == Counter(reference_unigram_scores(set(docs), docs[:60]))


@pytest.mark.parametrize(
    ("docs", "below"),
    [(edge_case_corpus(), 1003), (edge_case_corpus(), -99), ([], 0)],
    ids=["odd rows", "no training", "no rows"],
)
def test_every_row_is_scored(spark, docs, below):
    docs_df = make_docs_df(spark, docs, "score", "is_training", "n_tokens")
    scored_df = score_documents(
        docs_df, F.col("doc_id") < below, vocabulary_path(WORD_TOKENIZER)
    )
    actual = list(
        results(
            scored_df,
            "doc_id",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
        ).elements()
    )
    train_docs = [doc for doc in docs if doc[0] is not None and doc[0] < below]
    assert Counter((*row[:4], round(row[4], 4)) for row in actual) == Counter(
        reference_unigram_scores(docs, train_docs)
    )
    assert all(-math.inf < row[-1] < 0 for row in actual)


def test_held_out_text_scores_higher_than_reversed_text(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents").withColumn(
        "mirrored", F.lit(False)
    )
    reversed_df = docs_df.where(is_held_out(7)).withColumns(
        {"text": F.reverse("text"), "mirrored": F.lit(True)}
    )
    scored_df = score_documents(
        docs_df.union(reversed_df), ~is_held_out(7), vocabulary_path(WORD_TOKENIZER)
    )
    rows = (
        scored_df.where(is_held_out(7))
        .select("doc_id", "mirrored", F.col("score") / F.col("n_subwords"))
        .collect()
    )
    per_token_scores = {
        (doc_id, is_reversed): score for doc_id, is_reversed, score in rows
    }
    assert (
        np.mean(
            [
                per_token_scores[doc_id, False] > per_token_scores[doc_id, True]
                for doc_id, _ in per_token_scores
            ]
        )
        > 0.97
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    docs_df = read_table(spark, str(data_root / "sf0.1"), "documents")
    scored_df = score_documents(
        docs_df, ~is_held_out(7), vocabulary_path(WORD_TOKENIZER)
    )
    score, base_score = (
        scored_df.where(is_held_out(7)).agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert score > base_score
