"""Run a named corpus query and write its result as Parquet."""

import argparse

from matinee.llm import queries
from matinee.session import session_builder
from matinee.sources.tables import write_table

QUERIES = (
    queries.language_predictions,
    queries.embedding_neighbors,
    queries.packed_pieces,
    queries.repeated_passages,
    queries.personal_data,
    queries.embedding_duplicates,
    queries.toxicity_scores,
    queries.source_mix,
    queries.near_duplicates,
    queries.url_verdicts,
)


def main() -> None:
    parser = argparse.ArgumentParser(prog="matinee.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument("--data-dir", required=True)
        subparser.add_argument("--out-dir", required=True)
        subparser.set_defaults(query=query)
    options = parser.parse_args()
    spark = session_builder(f"matinee {options.query.__name__}").getOrCreate()
    write_table(options.query(spark, options.data_dir), options.out_dir).show(
        truncate=40
    )


if __name__ == "__main__":
    main()
