"""Entry point for `python -m mainsight` and for spark-submit."""

from mainsight.cli import main

if __name__ == "__main__":
    main()
