"""CLI entry point: run `python -m geoseason`, or pass this file to `spark-submit`."""

from geoseason.cli import main

main()
