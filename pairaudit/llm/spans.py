"""Character spans of pattern matches, as array columns of built-in functions.

``regexp_extract_all`` gives the matches and ``split`` the text between them,
so the running sum of their lengths gives each match's place. Positions count
code points; the end is exclusive. Patterns are Java regular expressions whose
repeated groups are possessive, so long runs neither recurse nor backtrack.

Long texts can have hundreds of thousands of matches. Spark's arrays grow by
copying, and comparing all spans of two kinds takes their product, so both are
done in chunks of neighbouring spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,value:string,part:string>"
#: Matches that are placed, or compared, together.
CHUNK = 256


def with_spans(frame: DataFrame, text: str, patterns: dict[str, tuple[str, int]], before: int = 0) -> DataFrame:
    """Adds one array of spans per name: all leftmost, non-overlapping matches in text order.

    ``patterns`` maps a column name to ``(pattern, group)``; ``part`` is the
    text of that group and ``value`` the whole match. With ``before``, ``part`` is
    instead the text of up to so many characters between the match and the last one.
    """
    found = {f"{n}_found": F.regexp_extract_all(F.col(text), F.lit(p), F.lit(0)) for n, (p, _) in patterns.items()}
    frame = frame.withColumns(found)
    details = {}
    for name, (pattern, group) in patterns.items():
        any_match = F.size(f"{name}_found") > 0
        gaps = F.transform(F.split(F.col(text), pattern, -1), F.char_length)
        details[f"{name}_gaps"] = F.when(any_match, gaps).otherwise(F.array().cast("array<int>"))
        if before:
            parts = F.transform(F.split(F.col(text), pattern, -1), lambda gap: F.right(gap, F.lit(before)))
            details[f"{name}_parts"] = F.when(any_match, parts).otherwise(F.array().cast("array<string>"))
        elif group:
            parts = F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(group))
            details[f"{name}_parts"] = F.when(any_match, parts).otherwise(F.array().cast("array<string>"))
    frame = frame.withColumns(details)
    spans = {name: _placed(name, group > 0 or before > 0) for name, (_, group) in patterns.items()}
    helpers = [c for c in (*found, *details)]
    return frame.withColumns(spans).drop(*helpers)


def _placed(name: str, has_part: bool) -> Column:
    """Spans from the lengths of the gaps before the matches and of the matches.

    Each chunk's first match starts where the chunks before it end.
    """
    part = f"{name}_parts[i]" if has_part else f"{name}_found[i]"
    start = f"acc.at + {name}_gaps[i]"
    end = f"{start} + char_length({name}_found[i])"
    last = f"size({name}_found) - 1"

    def chunk(first: str) -> str:
        return f"sequence({first}, least({first} + {CHUNK - 1}, {last}))"

    length = f"aggregate({chunk('c')}, 0, (sum, i) -> sum + {name}_gaps[i] + char_length({name}_found[i]))"
    starts = f"""aggregate(sequence(0, {last}, {CHUNK}), named_struct('at', 0, 'chunks', cast(array() as array<struct<c:int,at:int>>)),
        (acc, c) -> named_struct('at', acc.at + {length}, 'chunks', concat(acc.chunks, array(named_struct('c', c, 'at', acc.at)))),
        acc -> acc.chunks)"""
    return F.expr(
        f"""if(size({name}_found) = 0, cast(array() as array<{SPAN}>), flatten(transform({starts}, chunk -> aggregate(
            {chunk("chunk.c")},
            named_struct('at', chunk.at, 'spans', cast(array() as array<{SPAN}>)),
            (acc, i) -> named_struct(
                'at', {end},
                'spans', concat(acc.spans, array(named_struct(
                    'start', {start}, 'end', {end}, 'value', {name}_found[i], 'part', {part})))),
            acc -> acc.spans))))"""
    )


def in_chunks(spans: str) -> Column:
    """Spans in text order as chunks of neighbours, each with its first ``start`` and last ``end``."""
    return F.expr(
        f"""if(size({spans}) = 0, array(), transform(sequence(1, size({spans}), {CHUNK}), c -> named_struct(
            'start', {spans}[c - 1].start, 'end', element_at(slice({spans}, c, {CHUNK}), -1).end,
            'spans', transform(slice({spans}, c, {CHUNK}), s -> named_struct('start', s.start, 'end', s.end)))))"""
    )


def any_near(chunks: str, start: Column, end: Column, test: Callable[[Column], Column]) -> Column:
    """Whether a span of the chunks that touches ``start`` to ``end`` passes the test."""
    return F.exists(chunks, lambda c: (c["start"] < end) & (start < c["end"]) & F.exists(c["spans"], test))


def described(spans: Column) -> Column:
    """Spans with a ``kind`` as text: kind:start:end, comma-joined in array order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
