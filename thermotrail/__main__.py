"""Entry point for ``python -m thermotrail`` and ``spark-submit``."""

from thermotrail.cli import main

if __name__ == "__main__":
    main()
