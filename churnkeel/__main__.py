"""Entry point for running a job with ``python -m churnkeel`` or ``spark-submit``."""

from churnkeel.cli import main

if __name__ == "__main__":
    main()
