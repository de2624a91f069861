"""Entry point for ``python -m tickframe`` and ``spark-submit tickframe/__main__.py``."""

from tickframe.cli import main

if __name__ == "__main__":
    main()
