"""Entry point for `python -m tidemark.plans`. This file can also be passed to `spark-submit`."""

from tidemark.plans.runner import main

if __name__ == "__main__":
    main()
