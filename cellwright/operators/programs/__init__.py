"""External programs for the pipe jobs: each reads lines on standard input and
writes lines on standard output, as UTF-8 split only at LF."""

import os

HERE = os.path.dirname(os.path.abspath(__file__))


def program_path(name: str) -> str:
    return os.path.join(HERE, name)
