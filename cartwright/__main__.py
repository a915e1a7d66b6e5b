"""Entry point for running a job with ``python -m cartwright`` or ``spark-submit``."""

from cartwright.cli import main

if __name__ == "__main__":
    main()
