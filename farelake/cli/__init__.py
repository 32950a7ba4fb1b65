"""Run the lake's jobs from a shell or a scheduler. Paths may be on any file system that Spark can reach."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from farelake.cli import analysis, stages, tables, upkeep
from farelake.cli.options import Command
from farelake.errors import LakeError
from farelake.session import build_session

log = logging.getLogger("farelake")

EXIT_FAILED = 1


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(build_session(f"farelake {args.command}"), args)
    except LakeError as error:
        log.error("%s", error)
        return EXIT_FAILED
    return 0


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="farelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (stages, upkeep, tables, analysis):
        for command in vars(module).values():
            if isinstance(command, Command):
                summary = command.run.__doc__
                command.configure(
                    subparsers.add_parser(
                        command.name, help=summary, description=summary
                    )
                )
    return parser
