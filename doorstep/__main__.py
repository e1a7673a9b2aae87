"""CLI entry point, also used as the ``spark-submit`` application script."""

from doorstep.cli import main

if __name__ == "__main__":
    main()
