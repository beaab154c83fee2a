"""Name tokens and token-overlap agreement.

Compound and hyphenated names (``Vorla-Kestin``) are compared by their parts:
two names agree when they share a token.

* ``letters`` tokens are the maximal runs of Unicode letters (category L) of
  the full lower-case form of the name, so case and punctuation do not matter
  and no token is empty.
* ``ascii`` tokens are the historical ones: every character other than
  ``a``-``z`` becomes a space and the text is split at whitespace runs, empty
  pieces at either end kept. Capitals are not lower-cased, so any two
  capitalised names share the empty token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def letter_tokens_sql(x: str) -> str:
    """Lower-cased Unicode letter runs; ``[]`` when there are none."""
    return f"regexp_extract_all(lower({x}), r'\\p{{L}}+', 0)"


def ascii_tokens_sql(x: str) -> str:
    """Historical tokens: non ``a``-``z`` to space, split at whitespace runs."""
    return f"split(regexp_replace({x}, r'[^a-z]', ' '), r'\\s+', -1)"


def name_tokens_sql(x: str, tokenizer: str = "letters") -> str:
    if tokenizer == "letters":
        return letter_tokens_sql(x)
    if tokenizer == "ascii":
        return ascii_tokens_sql(x)
    raise ValueError(f"unknown tokenizer {tokenizer!r}")


def name_tokens(c: str, tokenizer: str = "letters") -> Column:
    """Tokens of the named column."""
    return F.expr(name_tokens_sql(f"`{c}`", tokenizer))


def names_agree_sql(a: str, b: str, tokenizer: str = "letters", null_names_agree: bool = True) -> str:
    """Boolean, never NULL: whether two names agree.

    With ``null_names_agree`` two NULLs agree and equal texts agree; otherwise
    (historical behaviour) a NULL on either side never agrees. In both modes a
    shared token makes the names agree.
    """
    overlap = f"coalesce(arrays_overlap({name_tokens_sql(a, tokenizer)}, {name_tokens_sql(b, tokenizer)}), false)"
    both = f"({a} IS NOT NULL AND {b} IS NOT NULL AND {overlap})"
    if null_names_agree:
        return f"(({a} <=> {b}) OR {both})"
    return both


def names_agree(a: str, b: str, tokenizer: str = "letters", null_names_agree: bool = True) -> Column:
    """Agreement of the two named columns."""
    return F.expr(names_agree_sql(f"`{a}`", f"`{b}`", tokenizer, null_names_agree))
