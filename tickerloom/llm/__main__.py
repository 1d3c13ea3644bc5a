"""The corpus jobs on the command line: ``python -m tickerloom.llm JOB DATA_DIR [options]``."""

from tickerloom.cli import main
from tickerloom.llm import jobs

main(modules=[jobs])
