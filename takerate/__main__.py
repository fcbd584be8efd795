"""Entry point for ``python -m takerate`` and ``spark-submit``."""

from takerate.cli import main

if __name__ == "__main__":
    main()
