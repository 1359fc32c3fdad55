"""``python -m tillwatch.llm QUERY --data FOLDER --output FOLDER``"""

import inspect
import sys

from tillwatch.llm import queries
from tillwatch.llm.command_line import run_from_command_line

if __name__ == "__main__":
    functions = inspect.getmembers(queries, inspect.isfunction)
    jobs = {name: job for name, job in functions if job.__module__ == queries.__name__}
    run_from_command_line(jobs, sys.argv[1:])
