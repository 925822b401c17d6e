"""CLI for corpus jobs: `python -m wardbook.llm JOB --data FOLDER --output FOLDER`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from wardbook.llm import queries
from wardbook.session import build_session
from wardbook.sources.sinks import publish

JOBS = {
    job.__name__: job
    for job in (
        queries.benchmark_leaks,
        queries.embedding_duplicates,
        queries.formatted_chats,
        queries.language_id,
        queries.near_duplicates,
        queries.packed_pieces,
        queries.personal_data,
        queries.token_counts,
        queries.token_stream,
        queries.web_archive,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, writing its rows to OUTPUT/result and any chat, token or archive files to OUTPUT/files."""
    parser = argparse.ArgumentParser(
        prog="python -m wardbook.llm",
        description="Prepare a text corpus as training data.",
        epilog="\n".join(
            f"{name:22}{inspect.getdoc(job)}" for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=list(JOBS), metavar="JOB")
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="the corpus tables"
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="where to write"
    )
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    options = (
        {"output": f"{args.output}/files"}
        if "output" in inspect.signature(job).parameters
        else {}
    )
    result = job(build_session(args.master), args.data, **options)
    publish(result, f"{args.output}/result").show(truncate=40)


if __name__ == "__main__":
    main()
