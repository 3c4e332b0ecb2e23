"""Run one of the queries from the command line, and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from mailtally.llm import queries
from mailtally.session import build_session
from mailtally.storage.scratch import release_scratch

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_rules,
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.substring_dedup,
        queries.license_scan,
        queries.language_id,
        queries.url_filter,
        queries.token_counts,
        queries.source_mixing,
        queries.sequence_packing,
        queries.lexical_search,
        queries.secret_scan,
        queries.token_alignment,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="mailtally.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    args = parser.parse_args(argv)

    spark = build_session(f"mailtally.llm {args.query}")
    QUERIES[args.query](spark, args.data_dir).write.parquet(args.output)
    release_scratch(spark)


if __name__ == "__main__":
    main()
