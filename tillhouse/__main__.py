"""Run a job with ``python -m tillhouse``, or by passing this file to spark-submit."""

from tillhouse.cli import main

if __name__ == "__main__":
    main()
