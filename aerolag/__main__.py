"""Run one job: ``python -m aerolag JOB --data-dir DIR [options]``."""

from aerolag.cli import main

if __name__ == "__main__":
    main()
