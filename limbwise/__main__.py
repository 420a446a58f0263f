"""Entry point for ``python -m limbwise`` and ``spark-submit``."""

from limbwise.cli import main

if __name__ == "__main__":
    main()
