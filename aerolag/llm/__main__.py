"""Run one corpus preparation job: ``python -m aerolag.llm JOB --data-dir DIR``."""

from aerolag.cli import main
from aerolag.llm import jobs

if __name__ == "__main__":
    main(catalog=jobs)
