"""CLI entry point for the corpus jobs."""

from doorstep.llm.cli import main

if __name__ == "__main__":
    main()
