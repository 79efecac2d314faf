"""Reducer: input lines ``key<TAB>n`` sorted by key; write ``key<TAB>sum`` per key.

The key is the text before the first tab. Input and output are UTF-8 lines
split only at LF.
"""

import sys


def main() -> None:
    out = sys.stdout.buffer
    current, total = None, 0
    for raw in sys.stdin.buffer:
        line = raw[:-1] if raw.endswith(b"\n") else raw
        key, _, value = line.partition(b"\t")
        if key != current:
            if current is not None:
                out.write(current + b"\t" + str(total).encode() + b"\n")
            current, total = key, 0
        total += int(value or b"0")
    if current is not None:
        out.write(current + b"\t" + str(total).encode() + b"\n")


if __name__ == "__main__":
    main()
