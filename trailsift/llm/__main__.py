"""Command-line entry point for the corpus jobs: ``python -m trailsift.llm JOB ...``."""

from __future__ import annotations

from collections.abc import Sequence

from trailsift import cli
from trailsift.llm.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    """Run the corpus job specified in ``argv``."""
    cli.main(
        argv,
        cli.build_batch_parser(
            "trailsift.llm", "Prepare a corpus for training language models.", JOBS
        ),
    )


if __name__ == "__main__":
    main()
