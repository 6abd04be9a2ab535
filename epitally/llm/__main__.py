"""Run one corpus job from the command line: ``python -m epitally.llm --help``."""

from epitally.cli import main
from epitally.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
