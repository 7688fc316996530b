"""Entry point for `python -m slotstar` and spark-submit."""

from slotstar.cli import main

if __name__ == "__main__":
    main()
