"""CLI for the corpus jobs: ``python -m yieldline.llm JOB FOLDER [--output FOLDER]``."""

import argparse

from yieldline.llm import jobs
from yieldline.session import start_session


def main() -> None:
    """Run one job, and write its result or print the first rows."""
    jobs_by_name = {job.__name__: job for job in jobs.JOBS}
    summaries = (
        f"  {name:17}{job.__doc__.splitlines()[0]}"
        for name, job in jobs_by_name.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m yieldline.llm",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs_by_name, metavar="job")
    parser.add_argument("data_dir", help="a folder with documents.parquet")
    parser.add_argument("--cores", type=int, help="run locally on this many threads")
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    args = parser.parse_args()

    result_df = jobs_by_name[args.job](start_session(args.cores), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
