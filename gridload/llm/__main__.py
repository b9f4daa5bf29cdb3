"""CLI entry point for the corpus jobs."""

from gridload.catalog import get_module_jobs
from gridload.cli import main
from gridload.llm import jobs

main(jobs=get_module_jobs(jobs))
