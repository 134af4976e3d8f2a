"""Write a corpus report: python -m stallbook.llm REPORT --source ... --output ..."""

import argparse
from collections.abc import Sequence

from stallbook.llm.queries import REPORTS, token_records
from stallbook.session import build_session
from stallbook.sources.outputs import Outputs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report named on the command line and write it to a table of the same name."""
    parser = argparse.ArgumentParser(
        prog="stallbook.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        command = subparsers.add_parser(
            report.__name__, help=report.__doc__.replace("%", "%%")
        )
        command.add_argument(
            "--source", required=True, help="the folder of the corpus tables"
        )
        command.add_argument("--output", required=True, help="the folder to store in")
        command.set_defaults(report=report)
    args = parser.parse_args(argv)
    outputs = Outputs(build_session(), args.output)
    extra_args = [outputs.path("tokens")] if args.report is token_records else []
    report_df = args.report(outputs.spark, args.source, *extra_args)
    outputs.table(args.report.__name__).write(report_df)


if __name__ == "__main__":
    main()
