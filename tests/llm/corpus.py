"""Small test corpora. All texts are synthetic, and the edge cases are intentional."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Doc = tuple[int | None, str | None]

# Names that collide with the operators' temporary columns, plus one that needs quoting.
PASSTHROUGH_COLUMNS = (
    "doc",
    "row",
    "_key",
    "_KEY_",
    "_found",
    "_computed",
    "node",
    "block",
    "start",
    "word",
    "odd.name",
)

_SYLLABLES = ("ka", "lo", "mi", "ré", "su", "Ta", "ne", "wo", "7", "ü")
_SEPARATORS = (" ", " ", " ", " ", "  ", "\n", "\t", "\r\n", " \v", "\f")


def random_text(rng: Random, num_words: int, max_syllables: int = 3) -> str:
    """Generate random words of up to ``max_syllables`` syllables, separated by all kinds of ASCII whitespace."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, max_syllables)))
        for _ in range(num_words)
    )
    return "".join(word + rng.choice(_SEPARATORS) for word in words)


def edge_case_corpus(seed: int = 0) -> list[Doc]:
    """Build a corpus with shared passages, nulls, blanks, a very long text, and duplicate texts, ids and rows."""
    rng = Random(seed)
    passages = [random_text(rng, rng.randint(5, 60)) for _ in range(8)]
    texts = [
        "".join(
            rng.choice([rng.choice(passages), random_text(rng, rng.randint(1, 30))])
            for _ in range(4)
        )
        for _ in range(60)
    ]
    texts += rng.sample(texts, 8)
    docs: list[Doc] = list(zip(rng.sample(range(-20, 500), len(texts)), texts))
    return docs + [
        (1000, None),
        (1001, ""),
        (1002, " \n\t "),
        (1003, "one"),
        (
            1004,
            "nul\0inside, no\u00a0break\u2028here \U0001f600 É İ e\u0301 it's <|endoftext|> 12345\x1c\x85",
        ),
        (1005, random_text(rng, 30_000) + passages[0]),
        (1006, "again " * 400),
        (1007, "again\n" * 30),
        (1008, texts[0] + " first of two"),
        (1008, texts[1] + " second of two"),
        (2**62, texts[2]),
        docs[3],
        docs[3],
        (None, texts[4]),
        (None, "only a row without an id has this text, " * 5),
        (None, None),
    ]


def make_docs_df(
    spark: SparkSession,
    docs: Sequence[Doc],
    *conflicting_columns: str,
    key: str = "doc_id",
) -> DataFrame:
    """Create a multi-partition DataFrame of ``docs`` with ``PASSTHROUGH_COLUMNS`` and ``conflicting_columns`` added."""
    ids, texts = zip(*docs) if docs else ((), ())
    df = spark.createDataFrame(
        pa.table({key: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())})
    )
    return with_passthrough_columns(df, *conflicting_columns).repartition(3)


def with_passthrough_columns(df: DataFrame, *conflicting_columns: str) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("untouched")
            for name in (*PASSTHROUGH_COLUMNS, *conflicting_columns)
        }
    )


def results(df: DataFrame, *columns: str) -> Counter:
    """Count each combination of values in ``columns``, asserting that ``PASSTHROUGH_COLUMNS`` are unchanged."""
    rows = df.collect()
    assert all(row[name] == "untouched" for row in rows for name in PASSTHROUGH_COLUMNS)
    assert len(set(df.columns)) == len(df.columns)
    return Counter(tuple(_hashable(row[name]) for name in columns) for row in rows)


def _hashable(value):
    return tuple(map(_hashable, value)) if isinstance(value, list | tuple) else value


def pack_token_ids(ids: Iterable[int]) -> bytes:
    return np.array(list(ids), "<u4").tobytes()


def brute_force_components(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[int | None]:
    """Return the minimum id in each row's connected component, computed by comparing all pairs."""
    components = [{row} for row in range(len(ids))]
    for i in range(len(ids)):
        for j in range(i):
            if j not in components[i] and has_edge(i, j):
                merged = components[i] | components[j]
                for row in merged:
                    components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
