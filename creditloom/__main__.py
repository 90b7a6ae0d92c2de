"""Entry point for `python -m creditloom` and for `spark-submit`."""

from creditloom.cli import main

if __name__ == "__main__":
    main()
