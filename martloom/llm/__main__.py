"""Run a predefined corpus job on a directory of tables, and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from martloom.llm import queries
from martloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m martloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        parameters = inspect.signature(job).parameters
        if job.__module__ == queries.__name__ and "data_dir" in parameters:
            command = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            command.add_argument(
                "--input", dest="data_dir", required=True, help="folder of tables"
            )
            command.add_argument("--output", required=True, help="new Parquet folder")
            if "output_dir" in parameters:
                command.add_argument(
                    "--files", dest="output_dir", help="where to keep its files"
                )
            command.set_defaults(job=job)

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    job(build_session(), **options).write.parquet(output)


if __name__ == "__main__":
    main()
