"""Mapper: for every token of every input line, write ``token<TAB>1``.

Tokens are maximal runs of characters other than space, tab, LF, CR and
form feed. Input and output are UTF-8 lines split only at LF.
"""

import re
import sys

DELIMITERS = re.compile(r"[ \t\n\r\f]+")


def main() -> None:
    out = sys.stdout.buffer
    for raw in sys.stdin.buffer:
        line = raw[:-1] if raw.endswith(b"\n") else raw
        for token in DELIMITERS.split(line.decode("utf-8")):
            if token:
                out.write(token.encode("utf-8") + b"\t1\n")


if __name__ == "__main__":
    main()
