"""CLI entry point for the corpus queries, fixity audit and token file reader."""

from kerbflow import cli
from kerbflow.llm import fixity, queries, token_files

COMMAND_MODULES = (queries, fixity, token_files)

if __name__ == "__main__":
    cli.main(modules=COMMAND_MODULES)
