"""Run a corpus job from the command line: ``python -m fleetplace.llm <job> <data_dir> [options]``."""

from fleetplace.cli import main

if __name__ == "__main__":
    main(packages=["llm"])
