"""Entry point for `python -m busbar` and spark-submit."""

from busbar.cli import main

if __name__ == "__main__":
    main()
