"""Entry point for ``python -m presslens`` and for ``spark-submit``."""

from presslens.cli import main

if __name__ == "__main__":
    main()
