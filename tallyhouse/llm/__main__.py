"""Run one corpus query over a folder of Parquet tables: ``python -m tallyhouse.llm QUERY --data DIR``."""

from __future__ import annotations

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.cli.common import add_output_args, write_or_show
from tallyhouse.llm import queries
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import scratch_scope

_QUERIES = (
    queries.quality_scores,
    queries.language_model_scores,
    queries.line_dedup,
    queries.substring_dedup,
    queries.simhash_near_dedup,
    queries.embedding_near_dedup,
    queries.benchmark_contamination,
    queries.bpe_round_trip,
    queries.token_shards,
    queries.warc_round_trip,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    queries_by_name = {query.__name__: query for query in _QUERIES}
    query_help = "\n".join(
        f"{name}: {query.__doc__}" for name, query in queries_by_name.items()
    )
    parser = ArgumentParser(
        description=__doc__,
        epilog=query_help,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query",
        choices=queries_by_name,
        metavar="QUERY",
        help="one of the queries listed below",
    )
    parser.add_argument(
        "--data",
        required=True,
        metavar="DIR",
        help="holds documents.parquet and the other tables",
    )
    add_output_args(parser)
    args = parser.parse_args(argv)
    with scratch_scope():
        write_or_show(
            queries_by_name[args.query](spark or build_session(), args.data), args
        )


if __name__ == "__main__":
    main()
