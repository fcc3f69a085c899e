"""Run a job from the command line: ``python -m ledgersieve <job> <source> [options]``."""

from ledgersieve.cli import main

if __name__ == "__main__":
    main()
