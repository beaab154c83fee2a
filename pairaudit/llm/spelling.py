"""Spelling variants: frequent words that differ by one letter, and the form each goes back to.

The words form a trie, kept as a table of edges and searched by joins. A search
state is a word, the near word it may lead to, and how many letters of that one
the trie is known to hold. Every word starts at all nodes of its own path. One
letter is then left out, or read as another that the trie has there, and from
there on the letters have to fit exactly. The frontier of states moves through the
trie level by level, each level joined with the edge table: states without a
fitting edge end there, and those that come to the end of a word have found a
neighbour.

A level covers a power of two of letters, the longest first, so that a word of n
letters needs log2(n) levels and not n. An edge therefore spans several letters;
it is stored as a hash of its node's path and its own letters. A second kind of
edge reads any one letter before them, which is where replaced letters are found.
Inserted letters need no search of their own: they are left out of the other word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairaudit.llm.exact_dedup import lower_ascii
from pairaudit.session import checkpoint_root

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 5
MIN_COUNT = 3


def word_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, word)`` for every run of Latin letters in every text, A-Z in lower case; none for NULL."""
    words = F.regexp_extract_all(lower_ascii(F.col(text_column)), F.lit(LETTERS), F.lit(0))
    return docs.select(F.col(id_column), F.explode(words).alias("word"))


def _stride(letters: str) -> str:
    """The largest power of two up to a number of letters; 0 for none."""
    return f"CASE WHEN {letters} > 0 THEN CAST(shiftleft(1, CAST(floor(log2({letters})) AS INT)) AS INT) ELSE 0 END"


def _edge(word: str, at: str, stride: str, skipped: int = 0) -> str:
    """Hash of the edge from a word's first ``at`` letters over ``stride`` letters, after ``skipped`` of any kind."""
    return f"xxhash64({skipped}, left({word}, {at}), substring({word}, {at} + {skipped} + 1, {stride}))"


def _places(words: DataFrame, last: str) -> DataFrame:
    """Each word at each of its trie nodes: ``at`` letters read, and ``left`` to read."""
    return words.selectExpr("word", "n", f"explode(sequence(0, {last})) AS at").withColumn("left", F.expr("char_length(word) - at"))


def _edited(words: DataFrame, exact: DataFrame) -> DataFrame:
    """States after the one edit and the letters of the first stride."""
    stride = _stride("left - 1")
    places = _places(words, "char_length(word) - 1")
    any_first = places.selectExpr(
        f"{_edge('word', 'at', stride, 1)} AS key", "substring(word, at + 1, 1) AS letter"
    ).repartition("key").distinct()
    replaced = places.selectExpr("word", "n", "at", f"{_edge('word', 'at', stride, 1)} AS key").join(any_first, "key")
    replaced = replaced.where("letter != substring(word, at + 1, 1)").selectExpr(
        "word", "n", "concat(left(word, at), letter, substring(word, at + 2)) AS near", "at + 1 AS at"
    )
    # Of a run of equal letters only the last is left out: each gives the same word.
    dropped = places.where("substring(word, at + 1, 1) != substring(word, at + 2, 1)").selectExpr(
        "word", "n", "concat(left(word, at), substring(word, at + 2)) AS near", "at"
    )
    first = _stride("char_length(near) - at")
    dropped = dropped.withColumn("key", F.expr(_edge("near", "at", first))).join(exact.select("key").distinct(), "key", "left_semi")
    return replaced.unionByName(dropped.drop("key")).selectExpr("word", "n", "near", f"at + {first} AS at")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by exactly one inserted, deleted or replaced letter.

    ``words`` has distinct ``word`` values and their counts ``n``. Returns
    ``(word, near, near_n)``, every pair in both directions.
    """
    checkpoint_root(words.sparkSession)
    exact = _places(words, "char_length(word)").selectExpr(
        f"{_stride('left')} AS stride", f"{_edge('word', 'at', _stride('left'))} AS key"
    ).distinct().checkpoint()
    # States that a level leaves alone stay where they are written.
    frontier = [_edited(words, exact).checkpoint()]
    longest = words.agg(F.max(F.char_length("word"))).first()[0] or 0
    # After the first stride fewer letters are left than it covered.
    for level in reversed(range(max(longest.bit_length() - 1, 0))):
        stride = 1 << level
        waiting = f"(char_length(near) - at) & {stride} != 0"
        moving = reduce(DataFrame.unionByName, [part.where(waiting) for part in frontier])
        moving = moving.withColumn("key", F.expr(_edge("near", "at", str(stride))))
        moved = moving.join(exact.where(f"stride = {stride}"), "key", "left_semi").selectExpr("word", "n", "near", f"at + {stride} AS at")
        frontier = [part.where(f"NOT ({waiting})") for part in frontier] + [moved.checkpoint()]
    ended = reduce(DataFrame.unionByName, frontier).select("word", "n", "near")
    pairs = ended.join(words.selectExpr("word AS near", "n AS near_n"), "near")
    one_way = pairs.select("word", "near", "near_n")
    # Leaving out a letter finds the shorter word; this is the way back.
    back = pairs.where("char_length(near) < char_length(word)").selectExpr("near AS word", "word AS near", "n AS near_n")
    return one_way.unionByName(back)


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where following the forms ends.

    A form is at least twice as frequent as its word, so paths are short and have
    no loops. Each round doubles the steps taken.
    """
    links = forms.selectExpr("word", "form AS root", "true AS open").checkpoint()
    while links.where("open").limit(1).count():
        ahead = links.selectExpr("word AS root", "root AS further")
        links = links.join(ahead, "root", "left").selectExpr(
            "word", "coalesce(further, root) AS root", "further IS NOT NULL AS open"
        ).checkpoint()
    return links.select("word", "root")


def spelling_variants(runs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, factor: int = 2) -> DataFrame:
    """Each frequent word with its near words and the form it is a variant of.

    ``runs`` has one row per occurrence of a ``word``; NULL ones don't count.
    Words have at least ``min_letters`` letters and ``min_count`` occurrences
    ``n``. ``n_near`` counts the words one edit away. ``form`` is the most frequent
    of them (the first in code-point order on ties) if it is at least ``factor``
    times as frequent as the word, else NULL, and ``form_n`` its count. ``root``
    follows the forms to the last one; a word without a form is its own root. An
    empty table gives an empty result.
    """
    checkpoint_root(runs.sparkSession)
    words = runs.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = words.where(F.col("n") >= min_count).checkpoint()
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.expr("min(struct(-near_n AS n, near)) AS best")
    )
    judged = words.join(near, "word", "left").selectExpr(
        "word", "n", "coalesce(n_near, 0L) AS n_near",
        f"CASE WHEN -best.n >= {factor} * n THEN best.near END AS form",
        f"CASE WHEN -best.n >= {factor} * n THEN -best.n END AS form_n",
    ).checkpoint()
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").selectExpr("word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n")
