import sys

from hearthrisk.cli import main, build_jobs_parser
from hearthrisk.llm.commands import COMMANDS

if __name__ == "__main__":
    sys.exit(
        main(
            parser=build_jobs_parser(
                COMMANDS,
                "hearthrisk.llm",
                "Preparing a text corpus for training, on Spark.",
            )
        )
    )
