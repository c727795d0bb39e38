"""Entry point for ``python -m fleetplace`` and for spark-submit."""

from fleetplace.cli import main

if __name__ == "__main__":
    main()
