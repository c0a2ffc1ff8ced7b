"""Command-line interface for the corpus queries: ``python -m ablens.llm``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ablens.llm import queries
from ablens.session import build_session

QUERIES = (
    queries.page_texts,
    queries.corpus_languages,
    queries.document_quality,
    queries.document_toxicity,
    queries.near_duplicate_classes,
    queries.benchmark_overlap,
    queries.nearest_embeddings,
    queries.document_pieces,
    queries.stored_token_ids,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one query and write its result to the output directory, alongside any files the query creates."""
    by_name = {query.__name__: query for query in QUERIES}
    query_help = "\n".join(
        f"{name:24} {inspect.getdoc(query).splitlines()[0]}"
        for name, query in by_name.items()
    )
    parser = argparse.ArgumentParser(
        "ablens.llm", epilog=query_help, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument("name", choices=by_name, metavar="NAME")
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", required=True, help="folder in which the new table NAME is written"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    args = parser.parse_args(argv)

    query = by_name[args.name]
    options = (
        {"output": args.output}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    query(spark or build_session(args.master), args.data, **options).write.parquet(
        f"{args.output}/{args.name}"
    )


if __name__ == "__main__":
    main()
