import hashlib
import zlib
from itertools import accumulate
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries, sql
from tallyhouse.llm.__main__ import main
from tallyhouse.llm.byte_bpe import parse_ranks
from tests.llm.corpus import brute_force_components, pack_token_ids
from tests.llm.test_byte_bpe import make_tiktoken_encoding
from tests.llm.test_language_model import reference_unigram_scores
from tests.llm.test_simhash import simhash
from tests.llm.test_token_store import encode_docs


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def docs(small_dir):
    return sorted(
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(queries.substring_dedup, sql.SUBSTRING_DEDUP_SQL, id="substrings"),
        pytest.param(queries.line_dedup, sql.LINE_DEDUP_SQL, id="lines"),
        pytest.param(
            queries.embedding_near_dedup, sql.VECTOR_COMPONENTS_SQL, id="embeddings"
        ),
        pytest.param(queries.warc_round_trip, sql.PAGE_RECORDS_SQL, id="archive"),
        pytest.param(
            queries.benchmark_contamination, sql.CONTAMINATION_SQL, id="contamination"
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "pages", "benchmark"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'")
        expected = conn.execute(statement).fetchall()
        columns = [name for name, *_ in conn.description]
    actual_df = query(spark, sample_dir)
    assert actual_df.columns == columns and sorted(actual_df.collect()) == sorted(
        expected
    )


def test_token_shards(spark, small_dir, docs):
    encoded_docs = [(doc_id, [*ids, 1]) for doc_id, ids in encode_docs(docs)]
    offsets = accumulate((len(ids) for _, ids in encoded_docs), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(pack_token_ids(ids)))
        for (doc_id, ids), offset in zip(encoded_docs, offsets)
    ]
    assert sorted(queries.token_shards(spark, small_dir).collect()) == expected


def test_simhash_components(spark, small_dir, docs):
    ids = [doc_id for doc_id, _ in docs]
    fingerprints = [simhash(text) for _, text in docs]
    components = brute_force_components(
        ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4
    )
    expected = list(zip(ids, (f"{value:016x}" for value in fingerprints), components))
    assert sorted(queries.simhash_near_dedup(spark, small_dir).collect()) == expected


def test_language_model_scores(spark, small_dir, docs):
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in docs]
    actual = sorted(queries.language_model_scores(spark, small_dir).collect())
    assert [row.held_out for row in actual] == held_out
    expected = reference_unigram_scores(
        docs, [doc for doc, is_held_out in zip(docs, held_out) if not is_held_out]
    )
    assert [
        (row.doc_id, *row[2:5], round(row.base_score, 4)) for row in actual
    ] == list(expected)


def test_bpe_round_trip(spark, small_dir, docs):
    encode = make_tiktoken_encoding(
        parse_ranks(Path(queries.vocabulary_path(queries.BYTE_RANKS)).read_bytes())
    ).encode_ordinary
    encoded_docs = (
        (doc_id, pack_token_ids(encode(text)), text.encode()) for doc_id, text in docs
    )
    assert sorted(queries.bpe_round_trip(spark, small_dir).collect()) == [
        (
            doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text).hexdigest(),
        )
        for doc_id, ids, text in encoded_docs
    ]


def test_cli_writes_query_result(spark, small_dir, docs, tmp_path):
    main(["line_dedup", "--data", small_dir, "--output", f"{tmp_path}/result"], spark)
    assert pq.read_table(f"{tmp_path}/result").num_rows == len(docs)
