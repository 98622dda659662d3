"""CLI entry point: run ``python -m snagmine``, or pass this file to ``spark-submit``."""

from snagmine.cli import main

if __name__ == "__main__":
    main()
