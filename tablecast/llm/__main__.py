"""CLI entry point for the corpus jobs: ``python -m tablecast.llm JOB --input DIR``."""

from __future__ import annotations

from collections.abc import Sequence

from tablecast.cli import build_job_parser, run_job
from tablecast.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected job."""
    parser = build_job_parser("tablecast.llm", jobs)
    args = parser.parse_args(argv)
    run_job(getattr(jobs, args.job), args.input, args, parser.error)


if __name__ == "__main__":
    main()
