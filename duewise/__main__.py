"""Entry point for `python -m duewise` and `spark-submit`."""

from duewise.cli import main

if __name__ == "__main__":
    main()
