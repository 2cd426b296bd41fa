"""Command-line entry point: ``python -m habitscore <kind> <mode> --settings <file>``."""

import argparse
import logging
from collections.abc import Sequence

from habitscore.jobs.modes import MODES, validate_mode, run
from habitscore.jobs.settings import Settings
from habitscore.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="habitscore", description="Train, tune or apply a client classifier."
    )
    parser.add_argument("kind", choices=MODES, help="what to work on")
    parser.add_argument(
        "mode",
        help="; ".join(f"{kind}: {', '.join(modes)}" for kind, modes in MODES.items()),
    )
    parser.add_argument("--settings", required=True, help="a TOML file")
    args = parser.parse_args(argv)
    try:
        validate_mode(args.kind, args.mode)
        settings = Settings.from_file(args.settings, args.kind, args.mode)
    except (OSError, TypeError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("habitscore").setLevel(logging.INFO)
    run(build_session(), args.kind, args.mode, settings)


if __name__ == "__main__":
    main()
