"""Entry point for ``python -m ledgerline`` and ``spark-submit``."""

from ledgerline.cli import main

if __name__ == "__main__":
    main()
