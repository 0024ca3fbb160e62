"""Entry point for `python -m reelbook` and `spark-submit`."""

from reelbook.cli import main

if __name__ == "__main__":
    main()
