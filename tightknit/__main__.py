"""Entry point for ``python -m tightknit`` and for ``spark-submit``."""

from tightknit.cli import main

if __name__ == "__main__":
    main()
