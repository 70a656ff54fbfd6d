"""CLI entry point for `python -m shelfline`."""

from shelfline.cli import main

main()
