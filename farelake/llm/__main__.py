"""Run one corpus operator on a directory of Parquet tables and write the result."""

from argparse import ArgumentParser
from collections.abc import Sequence

from farelake.llm import queries
from farelake.session import build_session

JOBS = (
    queries.surrogate_texts,
    queries.quality_scores,
    queries.repetition_verdicts,
    queries.deduplicated_lines,
    queries.deduplicated_passages,
    queries.near_copies,
    queries.source_mix,
    queries.bpe_round_trip,
    queries.token_budgets,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m farelake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "--snapshot",
            required=True,
            help="a folder with the tables documents, labels or embeddings",
        )
        job_parser.add_argument(
            "--output", required=True, help="the new folder for the result"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(
        build_session(f"farelake {args.job.__name__}"), args.snapshot
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
