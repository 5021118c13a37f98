"""Entry point for ``python -m grandlivre.llm`` and for spark-submit."""

from grandlivre.llm.cli import main

if __name__ == "__main__":
    main()
