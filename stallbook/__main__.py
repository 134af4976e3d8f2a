"""Entry point for ``python -m stallbook`` and for spark-submit."""

from stallbook.cli import main

if __name__ == "__main__":
    main()
