"""Entry point for ``python -m dialwright`` and ``spark-submit``."""

from dialwright.cli import main

if __name__ == "__main__":
    main()
