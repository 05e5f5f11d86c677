"""Entry point for `python -m tallymill.llm` and `spark-submit`."""

from tallymill.llm.cli import main

if __name__ == "__main__":
    main()
