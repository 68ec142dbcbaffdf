import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.fitting import bounded_sample
from tallyhouse.llm.network import Network, TrainingConfig, fit_temperature
from tallyhouse.llm.quality import QualityClassifier
from tallyhouse.llm.queries import is_held_out, quality_scores, read_table
from tallyhouse.llm.random_indexing import WordSpace, WordVectors
from tallyhouse.llm.words import TokenizedWords
from tests.llm.corpus import make_docs_df, edge_case_corpus, results

FAST_TRAINING = TrainingConfig(steps=200)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = ["the cat sleeps", "the dog sleeps", "two plus four"] * 5
    vectors = WordVectors.fit(
        make_docs_df(spark, list(enumerate(texts))),
        WordSpace(dimensions=256, word_rows=4096),
    )
    cat, dog, plus = vectors.table[
        vectors.space.rows_of(TokenizedWords(pa.array([b"cat dog plus"])))[:, 0]
    ]
    assert cat @ dog > 0.8 > 0.3 > abs(cat @ plus)


def test_pooling_uses_full_text_without_crossing_documents():
    space = WordSpace()
    vectors = WordVectors(
        space, np.random.default_rng(0).normal(size=space.shape).astype(np.float32)
    )
    texts = pa.array([b"a b", None, b"x " * 20_000 + b"Y! " * 20_000, b"c"])
    pooled = vectors.pool(texts)
    assert pooled == pytest.approx(
        np.vstack([vectors.pool(texts[row : row + 1]) for row in range(4)]), abs=0.01
    )
    expected_mean = vectors.pool(pa.array([b"x", b"Y!"])).mean(axis=0)
    assert (
        pooled[2, :64] == pytest.approx(expected_mean[:64], abs=0.01)
        and not pooled[1].any()
    )


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (points.prod(axis=1) > 0).astype(float)
    network = Network.fit(points[:2000], labels[:2000])
    assert ((network.probabilities(points[2000:]) > 0.5) == labels[2000:]).mean() > 0.9


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels.astype(float)) == pytest.approx(
        3, rel=0.1
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample, repartitioned_sample = (
        bounded_sample(spark.range(5000, numPartitions=n), F.col("id"), 100).collect()
        for n in (1, 7)
    )
    assert sample == repartitioned_sample and len(sample) == 100


def test_scores_depend_only_on_text_for_edge_case_docs_and_labels(spark):
    docs = edge_case_corpus()
    docs_df = make_docs_df(spark, docs, "score", "quality", "features")
    labels = [(doc_id, len(text or "") % 2) for doc_id, text in docs] + [
        (1003, 0),
        (1004, None),
        (777_777, 1),
    ]
    scored_df = QualityClassifier.fit(
        docs_df, make_labels_df(spark, labels), 50, training=FAST_TRAINING
    ).with_scores(docs_df)
    actual = list(results(scored_df, "text", "score").elements())
    score_by_text = {}
    assert len(actual) == len(docs) and len({score for _, score in actual}) > 10
    for text, score in actual:
        assert 0 <= score <= 1 and score_by_text.setdefault(
            (text or "").strip(), score
        ) == pytest.approx(score, abs=1e-4)


@pytest.mark.parametrize("docs", [[], [(1, "some text")]], ids=["no rows", "no labels"])
def test_scores_default_to_one_half_without_labels(spark, docs):
    docs_df = make_docs_df(spark, docs)
    scored_df = QualityClassifier.fit(docs_df, make_labels_df(spark, [])).with_scores(
        docs_df
    )
    assert [row.score for row in scored_df.collect()] == [0.5] * len(docs)


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels_df = read_table(spark, sample_dir, "labels")
    read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_quality = F.when(is_held_out(4), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    scored_pdf, flipped_pdf = (
        quality_scores(spark, folder)
        .where("held_out")
        .join(labels_df, "doc_id")
        .orderBy("doc_id")
        .toPandas()
        for folder in (sample_dir, str(tmp_path))
    )
    assert (scored_pdf.predicted == scored_pdf.quality).mean() > 0.92
    assert (
        (scored_pdf.score - scored_pdf.quality) ** 2
    ).mean() < 0.5 * scored_pdf.quality.var()
    assert flipped_pdf.score.tolist() == pytest.approx(
        scored_pdf.score.tolist(), abs=0.01
    )
