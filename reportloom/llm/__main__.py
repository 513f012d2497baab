"""CLI entry point: ``python -m reportloom.llm JOB DATA_DIR [options]``."""

from reportloom import cli
from reportloom.llm import jobs

if __name__ == "__main__":
    cli.run(
        cli.build_parser(
            "reportloom.llm",
            "Prepare text corpora for training.",
            cli.get_module_jobs(jobs),
        )
    )
