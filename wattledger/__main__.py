"""CLI entry point for `python -m wattledger`."""

from wattledger.cli import main

main()
