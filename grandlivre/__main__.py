"""Entry point for ``python -m grandlivre`` and for spark-submit."""

from grandlivre.cli import main

if __name__ == "__main__":
    main()
