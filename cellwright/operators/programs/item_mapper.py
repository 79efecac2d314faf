"""Mapper: for every valid "item quantity" line write ``item<TAB>quantity``.

Fields are split on runs of space, tab, VT, FF, CR and LF after stripping
them at the end; field 1 is the item, field 2 a 32-bit integer. Lines that
do not qualify are skipped. Input and output are UTF-8 lines split only at LF.
"""

import re
import sys

SPACE = re.compile(r"[ \t\x0b\f\r\n]+")
INTEGER = re.compile(r"[+-]?[0-9]+")


def main() -> None:
    out = sys.stdout.buffer
    for raw in sys.stdin.buffer:
        line = (raw[:-1] if raw.endswith(b"\n") else raw).decode("utf-8")
        stripped = re.sub(r"[ \t\x0b\f\r\n]+\Z", "", line)
        if not stripped:
            continue
        fields = SPACE.split(stripped)
        if len(fields) < 2 or not fields[0] or not INTEGER.fullmatch(fields[1]):
            continue
        qty = int(fields[1])
        if -(2**31) <= qty < 2**31:
            out.write(f"{fields[0]}\t{qty}\n".encode("utf-8"))


if __name__ == "__main__":
    main()
