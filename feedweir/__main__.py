"""Entry point for ``python -m feedweir`` and for ``spark-submit``."""

from feedweir.cli import main

if __name__ == "__main__":
    main()
