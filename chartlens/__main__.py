"""Entry point for ``python -m chartlens`` and for ``spark-submit``."""

from chartlens.cli import main

if __name__ == "__main__":
    main()
