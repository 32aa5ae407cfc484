"""``python -m tabwright.llm JOB --input PATH --output PATH``."""

import sys

from tabwright import cli
from tabwright.llm import jobs

sys.exit(cli.main(jobs=cli.get_module_jobs(jobs)))
