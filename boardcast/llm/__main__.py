"""Run a predefined corpus query: ``python -m boardcast.llm NAME --source FOLDER --output PATH``."""

import argparse
from collections.abc import Sequence

from boardcast.llm import queries
from boardcast.session import build_session
from boardcast.sources.versions import publishing

QUERIES = {
    query.__name__: query
    for query in (
        queries.suffix_array_dedup,
        queries.substring_dedup,
        queries.minhash_near_dedup,
        queries.quality_scores,
        queries.quality_rules,
        queries.secret_scan,
        queries.source_mix,
        queries.sentencepiece_round_trip,
        queries.warc_round_trip,
        queries.exact_top_k,
    )
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Publish one query's result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m boardcast.llm", description=main.__doc__
    )
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument("--source", required=True, help="a folder of Parquet tables")
    parser.add_argument("--output", required=True, help="where the result is published")
    args = parser.parse_args(arguments)
    spark = build_session(f"boardcast {args.name}")
    with publishing(spark, args.output) as staging:
        QUERIES[args.name](spark, args.source).write.parquet(
            f"{staging.folder}/{args.name}"
        )


if __name__ == "__main__":
    main()
