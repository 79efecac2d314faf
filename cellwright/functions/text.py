"""Column expressions for tokens, line ends, fields and strict integers.

All but ``line_starts`` are built-in Spark expressions (Java regular
expressions), so they run inside whole-stage code generation with no Python in
the loop.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Token delimiters: space, tab, LF, CR and form feed, exactly. Vertical tab,
# no-break space, em space and a byte-order mark are token characters.
TOKEN_DELIMITERS = r"[ \t\n\r\f]+"

# Line terminators: CRLF, a lone CR or a lone LF.
LINE_TERMINATOR = r"\r\n|\r|\n"

# Field separators of item and record lines: space, tab, VT, FF, CR, LF.
FIELD_SPACE = r"[ \t\x0B\f\r\n]"

# An integer: optional sign and ASCII digits only, nothing around them.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(text: Column | str) -> Column:
    """Array of the text cut at every delimiter run, keeping empty edge pieces.

    ``"a b "`` gives ``["a", "b", ""]``; an empty text gives ``[""]``. The
    first and last elements are the edges that may continue a token of the
    neighbouring block; every other element is a whole token.
    """
    return F.split(_col(text), TOKEN_DELIMITERS, -1)


def tokens(text: Column | str) -> Column:
    """Array of the non-empty tokens of a text."""
    return F.filter(split_tokens(text), lambda t: t != F.lit(""))


def split_lines(text: Column | str) -> Column:
    """Array of the text cut at every line terminator, keeping a trailing piece."""
    return F.split(_col(text), LINE_TERMINATOR, -1)


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def line_starts(data: pa.Array) -> pa.Array:
    """Byte offsets within a text at which its pieces between line ends start; the first is 0."""
    data = data.cast(pa.large_binary())
    sizes, out = [0], []
    for value in data:
        text = np.frombuffer(value.as_py() or b"", np.uint8)
        feed, back = text == 10, text == 13
        # A line end closes at a line feed, or at a carriage return without one.
        ends = feed | (back & ~np.append(feed[1:], False))
        out.append(np.append(0, np.flatnonzero(ends) + 1))
        sizes.append(sizes[-1] + len(out[-1]))
    starts = np.concatenate([*out, np.empty(0, int)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(starts))


def fields(line: Column | str) -> Column:
    """Fields of a line: strip trailing space, then split on runs of it.

    A leading run gives an empty first field, ``''`` has one field and a
    line of only spaces has none.
    """
    line = _col(line)
    stripped = F.regexp_replace(line, FIELD_SPACE + r"+\z", "")
    blank = (line != F.lit("")) & (stripped == F.lit(""))
    return F.when(blank, F.array().cast("array<string>")).otherwise(
        F.split(stripped, FIELD_SPACE + "+", -1)
    )


def strict_int(text: Column | str) -> Column:
    """The text as a 32-bit integer when it is exactly one, else null."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def strict_long(text: Column | str) -> Column:
    """The text as a 64-bit integer when it is exactly one, else null."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def code_points(text: Column | str) -> Column:
    """Length in Unicode code points (Spark's ``length`` counts code points)."""
    return F.length(_col(text))


def utf8_bytes(text: Column | str) -> Column:
    return F.octet_length(_col(text))
