"""CLI entry point for the corpus jobs: ``python -m tillwise.llm JOB DATA_DIR [options]``."""

from tillwise.cli import main
from tillwise.jobs import discover_jobs
from tillwise.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs([queries]))
