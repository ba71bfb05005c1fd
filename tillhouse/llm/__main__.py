"""CLI entry point for the corpus jobs: ``python -m tillhouse.llm JOB DATA_DIR [options]``."""

from __future__ import annotations

from collections.abc import Sequence

from tillhouse import cli
from tillhouse.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``, or list the available jobs if none is given."""
    cli.main(argv, {job.__name__: job for job in jobs.JOBS}, [jobs])


if __name__ == "__main__":
    main()
