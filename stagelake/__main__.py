"""Entry point for ``python -m stagelake``."""

from stagelake.cli import main

if __name__ == "__main__":
    main()
