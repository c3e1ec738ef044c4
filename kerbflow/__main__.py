"""Entry point for ``python -m kerbflow COMMAND`` and spark-submit."""

from kerbflow.cli import main

main()
