"""``python -m civitally.llm JOB DATA_DIR [options]``"""

from civitally.catalog import discover_jobs
from civitally.cli import main
from civitally.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
