"""Run a corpus query on a data folder and write its result as Parquet."""

from argparse import ArgumentParser

from tallyhouse.llm import queries
from tallyhouse.plans import get_module_queries
from tallyhouse.session import build_session

if __name__ == "__main__":
    named = get_module_queries(queries)
    parser = ArgumentParser(prog="python -m tallyhouse.llm", description=__doc__)
    parser.add_argument("query", choices=sorted(named))
    parser.add_argument("data", help="folder that holds the corpus tables")
    parser.add_argument("output", help="new folder for the result")
    arguments = parser.parse_args()
    named[arguments.query](build_session(), arguments.data).write.parquet(
        arguments.output
    )
