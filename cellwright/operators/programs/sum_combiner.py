"""Combiner: input lines ``key<TAB>n`` in any order; write ``key<TAB>sum`` lines that add up to them.

The sums are held in memory. When they fill their room they are written and
begun anew, so a key may come more than once. The key is the text before the
first tab. Input and output are UTF-8 lines split only at LF.
"""

import sys

#: Bytes that the held sums may take, and what one takes besides its key.
ROOM = 64 << 20
ENTRY = 150


def main() -> None:
    out = sys.stdout.buffer
    sums, used = {}, 0

    def write() -> None:
        for key, total in sums.items():
            out.write(key + b"\t" + str(total).encode() + b"\n")
        sums.clear()

    for raw in sys.stdin.buffer:
        line = raw[:-1] if raw.endswith(b"\n") else raw
        key, _, value = line.partition(b"\t")
        if key not in sums:
            used += len(key) + ENTRY
            if used > ROOM:
                write()
                used = len(key) + ENTRY
            sums[key] = 0
        sums[key] += int(value or b"0")
    write()


if __name__ == "__main__":
    main()
