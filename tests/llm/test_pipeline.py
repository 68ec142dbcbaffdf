"""Corpus pipeline tests, using synthetic documents that each target one stage."""

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm.byte_bpe import with_bpe_ids, with_decoded_bytes
from tallyhouse.llm.queries import BYTE_RANKS, vocabulary_path
from tests.llm.corpus import make_docs_df, edge_case_corpus, random_text, results

CONFLICTING_COLUMNS = ("score", "n_lines", "fingerprint", "contaminated")


def write_tables(spark, folder, docs, labels, items):
    docs_df = make_docs_df(spark, docs, *CONFLICTING_COLUMNS).selectExpr(
        "*", "cast(length(text) AS long) AS n_chars"
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    make_docs_df(spark, items, key="item_id").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    rng = Random(0)
    clean_docs = {
        n: " ".join(random_text(rng, rng.randint(100, 3000)).split()) for n in range(60)
    }
    low_quality_docs = {
        100 + n: "!! ".join(text.upper().split()) for n, text in clean_docs.items()
    }
    footer = "\nka lo\nmi su\nne wo"
    docs = {
        **clean_docs,
        **low_quality_docs,
        1: clean_docs[1] + footer,
        2: clean_docs[2] + footer,
        200: max(clean_docs.values(), key=len) + " ka",
    }
    labels = [(n, 1) for n in range(10, 60)] + [(100 + n, 0) for n in range(10, 60)]
    folder = write_tables(
        spark,
        tmp_path,
        list(docs.items()),
        labels,
        [(1, " ".join(clean_docs[4].split()[50:62]))],
    )

    decoded_df = with_decoded_bytes(
        corpus_pipeline.run(spark, folder), vocabulary_path(BYTE_RANKS)
    )
    expected = {n: text for n, text in {**clean_docs, 1: docs[1]}.items() if n != 4}
    actual = results(decoded_df, "doc_id", "n_chars", "decoded")
    assert sorted(actual.elements()) == [
        (n, len(text), text.encode()) for n, text in expected.items()
    ]


def test_pipeline_deduplicates_single_line_footer_and_repeated_paragraph(
    spark, tmp_path
):
    rng = Random(1)
    paragraph, *unique_texts = (
        " ".join(random_text(rng, 80).split()) for _ in range(21)
    )
    footer = "ka lo mi su"
    docs = {n: f"{text}\n{footer}" for n, text in enumerate(unique_texts)}
    docs |= {n: f"{paragraph}\n{unique_texts[n]}" for n in (5, 9)}
    folder = write_tables(
        spark, tmp_path, list(docs.items()), [(n, 1) for n in docs], []
    )

    decoded_df = with_decoded_bytes(
        corpus_pipeline.run(spark, folder), vocabulary_path(BYTE_RANKS)
    )
    expected = [
        (n, (docs[n] if n in (0, 5) else text).encode())
        for n, text in enumerate(unique_texts)
    ]
    assert sorted(results(decoded_df, "doc_id", "decoded").elements()) == expected


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_handles_edge_cases_and_preserves_schema(spark, tmp_path, stage):
    docs = edge_case_corpus()
    folder = write_tables(
        spark, tmp_path, docs, [(doc_id, 1) for doc_id, _ in docs], [(1, "again again")]
    )
    input_df = spark.read.parquet(f"{folder}/documents.parquet")
    output_df = stage(spark, input_df, folder)
    assert output_df.dtypes == input_df.dtypes
    assert results(output_df, *CONFLICTING_COLUMNS).keys() == {
        ("untouched",) * len(CONFLICTING_COLUMNS)
    }
    assert results(output_df, "doc_id", "text")[1003, "one"] == 1


def test_token_ids_round_trip_for_edge_cases(spark, tmp_path):
    docs = edge_case_corpus()
    encoded_df = corpus_pipeline.encode_tokens(
        spark, make_docs_df(spark, docs), str(tmp_path)
    )
    assert results(encoded_df, "round_trips") == {(True,): len(docs)}
    assert not {"text", "decoded"} & set(encoded_df.columns)


def test_flags_round_trip_mismatches(spark, tmp_path, monkeypatch):
    def encode_lowercased(docs_df, ranks_path):
        lowercased_df = with_bpe_ids(
            docs_df.withColumn("text", F.lower("text")), ranks_path
        )
        return docs_df.join(lowercased_df.select("doc_id", "ids"), "doc_id")

    monkeypatch.setattr(corpus_pipeline, "with_bpe_ids", encode_lowercased)
    encoded_df = corpus_pipeline.encode_tokens(
        spark, make_docs_df(spark, [(1, "ka lo"), (2, "Ka lo")]), str(tmp_path)
    )
    assert results(encoded_df, "doc_id", "round_trips").keys() == {
        (1, True),
        (2, False),
    }


def test_empty_tables(spark, tmp_path):
    assert not corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], [], [])
    ).collect()
