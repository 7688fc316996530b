"""Run one corpus report from the command line."""

from slotstar import catalog, cli
from slotstar.llm import queries

if __name__ == "__main__":
    cli.main(queries=catalog.discover_queries(queries))
