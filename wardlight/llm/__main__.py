"""Run one corpus operator with its standard settings: `python -m wardlight.llm --help`."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from wardlight.llm import queries
from wardlight.scratch import scratch_scope
from wardlight.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.html_extraction,
        queries.toxicity_scores,
        queries.license_scan,
        queries.exact_dedup,
        queries.simhash_near_dedup,
        queries.minhash_fingerprints,
        queries.token_counts,
        queries.source_mixture,
        queries.byte_bpe_ids,
        queries.token_store,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line and write its output."""
    parser = ArgumentParser(
        prog="python -m wardlight.llm",
        description="Prepare a corpus for training language models.",
        epilog="\n".join(f"{name:22}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument(
        "--data", required=True, help="the folder that holds the corpus tables"
    )
    parser.add_argument("--out", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    spark, job = build_session(), JOBS[args.job]
    with scratch_scope(spark):
        if job is queries.token_store:
            job(spark, args.data, args.out)
        else:
            job(spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
