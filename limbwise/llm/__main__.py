"""Entry point for ``python -m limbwise.llm``, which runs the built-in corpus jobs."""

from collections.abc import Sequence

from limbwise import cli
from limbwise.catalogue import jobs_of
from limbwise.llm import queries


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one corpus job and preview its result."""
    cli.main(arguments, cli.build_parser(jobs_of(queries), "limbwise.llm"))


if __name__ == "__main__":
    main()
