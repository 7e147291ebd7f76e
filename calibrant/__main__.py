"""Run with ``python -m calibrant``, or pass this file to ``spark-submit``."""

from calibrant.cli import main

if __name__ == "__main__":
    main()
