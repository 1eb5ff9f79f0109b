"""Entry point for ``python -m parcelcast.llm JOB --input FOLDER --output FOLDER [options]``."""

from parcelcast.cli import main
from parcelcast.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
