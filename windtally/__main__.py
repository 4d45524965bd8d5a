"""Entry point for ``python -m windtally`` and for ``spark-submit``."""

from windtally.cli import main

if __name__ == "__main__":
    main()
