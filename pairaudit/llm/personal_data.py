"""Personal data in texts, with weak supervision for the unclear cases.

Exact patterns (email, ip, card, phone) are always reported. Other number-like
and address-like runs are only candidates. Three labelers vote on each, for
(1), against (-1) or not at all (0): the pattern labeler on its form, the
gazetteer labeler on known prefixes and domains, the context labeler on the
words before it. Exact matches vote too, so the labelers also see clear cases.
Expectation-maximisation over the counts of vote patterns estimates how
reliable each labeler is, without hand labels. Its posteriors then train the
span classifier, a naive Bayes table over votes and forms, which decides which
candidates are reported. Everything runs as built-in Spark functions; the vote
table has at most 27 rows for each form, whatever the size of the input.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairaudit.llm.spans import any_near, in_chunks, with_spans
from pairaudit.session import checkpoint_root

ROUNDS = 12
CONTEXT = 30

PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0,
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", 0),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", 0),
    "number": (r"(?<![A-Za-z0-9+.])[0-9](?:[\x20()/.-]?[0-9]){6,}+(?![A-Za-z0-9])", 0),
    "contact": (
        r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}+\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,64}+(?:\x20?[(\[]dot[)\]]\x20?|\.)[A-Za-z]{2,10}",
        0,
    ),
}
EXACT = ("email", "ip", "card", "phone")
#: Words that announce personal data, in the four languages of the collection.
CONTEXT_WORDS = (
    "mail|phone|tel|call|fax|mobile|contact|card|visa|iban|account|ssn|passport|"
    "telefon|handy|konto|ausweis|carte|compte|passeport|tarjeta|cuenta|pasaporte|correo"
)
#: Leading digits of payment cards, international and toll-free calls.
KNOWN_PREFIXES = "^(?:4|5[1-5]|3[47]|6011|65|00|1?800)"
KNOWN_DOMAINS = r"(?i)(?:\.|dot[)\]]\x20?)(?:com|net|org|edu|gov|io|de|fr|es|uk)$"
OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Luhn's check sum: every second digit from the right doubled, less 9 above 9."""

    def weight(position: Column) -> Column:
        digit = F.substring(digits, -position, F.lit(1)).cast("int")
        double = digit * 2
        return F.when(position % 2 == 1, digit).when(double > 9, double - 9).otherwise(double)

    places = F.sequence(F.lit(1), F.char_length(digits))
    return F.aggregate(places, F.lit(0), lambda total, p: total + weight(p)) % 10 == 0


def _is_card(span: Column) -> Column:
    digits = _digits(span["value"])
    return F.when(F.char_length(digits).between(13, 19), _passes_luhn(digits)).otherwise(False)


def _is_ip(span: Column) -> Column:
    return span["value"].rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")


def _is_phone(span: Column) -> Column:
    return F.char_length(_digits(span["value"])).between(9, 15)


def _overlaps(span: Column, others: str) -> Column:
    start, end = span["start"], span["end"]
    return any_near(f"{others}_chunks", start, end, lambda o: (o["start"] < end) & (start < o["end"]))


def _vote(condition: Column, against: Column | None = None) -> Column:
    votes = F.when(condition, 1)
    return (votes if against is None else votes.when(against, -1)).otherwise(0)


def _labelled(name: str) -> Column:
    """Spans of a kind with the three votes and a form for the classifier."""

    def label(span: Column) -> Column:
        value, size = span["value"], F.char_length(_digits(span["value"]))
        if name in EXACT:
            pattern = F.lit(1)
        elif name == "number":
            pattern = _vote(value.rlike(r"^[0-9]{3}[\x20./-][0-9]{2,4}[\x20./-][0-9]{4}$"), ~size.between(9, 15))
        else:
            pattern = _vote(value.contains("@") | value.rlike(r"(?i)[(\[]dot[)\]]"))
        gazetteer = _vote(value.rlike(KNOWN_DOMAINS)) if name in ("email", "contact") else _vote(value.rlike(KNOWN_PREFIXES))
        return F.struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            F.lit(name).alias("kind"),
            pattern.alias("pattern"),
            gazetteer.alias("gazetteer"),
            _vote(span["part"].rlike(f"(?i){CONTEXT_WORDS}")).alias("context"),
            F.concat(F.lit(name[0]), F.least(size, F.lit(20)).cast("string")).alias("form"),
        )

    return F.transform(name, label)


def candidate_spans(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``(_id, exact, weak)``: the exact matches and the candidates of every text, with their votes."""
    rows = docs.select(
        F.col(id_column).alias("_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("_text")
    )
    found = with_spans(rows, "_text", PATTERNS, before=CONTEXT)
    valid = {"ip": _is_ip, "card": _is_card, "phone": _is_phone}
    found = found.withColumns({name: F.filter(name, test) for name, test in valid.items()})

    found = found.withColumns({f"{name}_chunks": in_chunks(name) for name in EXACT})

    def is_new(span: Column) -> Column:
        clash = _overlaps(span, "email")
        for name in EXACT[1:]:
            clash = clash | _overlaps(span, name)
        return ~clash

    found = found.withColumns({name: F.filter(name, is_new) for name in ("number", "contact")})
    return found.select(
        "_id",
        F.concat(*(_labelled(name) for name in EXACT)).alias("exact"),
        F.concat(_labelled("number"), _labelled("contact")).alias("weak"),
    )


VOTES = ("pattern", "gazetteer", "context")


def labeler_reliabilities(votes: DataFrame, rounds: int = ROUNDS) -> tuple[float, dict[tuple[str, int], float]]:
    """Prior log-odds and, per labeler and vote, the log-odds that the vote adds.

    ``votes`` has the counts ``n`` of each pattern of votes. Expectation: the
    posterior of every pattern under the current reliabilities. Maximisation:
    each labeler's share of votes among likely and unlikely spans. It starts
    from the assumption that a vote is right more often than wrong.
    """
    prior = 0.0
    weight = {(name, vote): 1.0 * vote for name in VOTES for vote in (-1, 0, 1)}
    for _ in range(rounds):
        posterior = _posterior(prior, weight)
        sums = [F.sum(posterior * F.col("n")).alias("yes"), F.sum((1 - posterior) * F.col("n")).alias("no")]
        for name, vote in weight:
            given = F.when(F.col(name) == vote, F.col("n")).otherwise(0)
            sums += [F.sum(posterior * given).alias(f"{name}{vote}yes"), F.sum((1 - posterior) * given).alias(f"{name}{vote}no")]
        row = votes.agg(*sums).first()
        if row["yes"] is None:
            break
        prior = math.log((row["yes"] + 1) / (row["no"] + 1))
        weight = {
            (name, vote): math.log((row[f"{name}{vote}yes"] + 1) / (row["yes"] + 3))
            - math.log((row[f"{name}{vote}no"] + 1) / (row["no"] + 3))
            for name, vote in weight
        }
    return prior, weight


def _posterior(prior: float, weight: dict[tuple[str, int], float]) -> Column:
    odds = F.lit(prior)
    for name in VOTES:
        by_vote = F.when(F.col(name) == -1, weight[name, -1]).when(F.col(name) == 0, weight[name, 0])
        odds = odds + by_vote.otherwise(weight[name, 1])
    return 1 / (1 + F.exp(-odds))


def accepted_patterns(spans: DataFrame) -> list[str]:
    """The combinations of votes and form that the trained classifier reports."""
    votes = spans.groupBy(*VOTES, "form").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    prior, weight = labeler_reliabilities(votes)
    soft = votes.withColumn("q", _posterior(prior, weight))
    total = soft.agg(F.sum(F.col("q") * F.col("n")).alias("yes"), F.sum((1 - F.col("q")) * F.col("n")).alias("no")).first()
    if total["yes"] is None:
        return []
    forms = soft.groupBy("form").agg(
        (
            F.log((F.sum(F.col("q") * F.col("n")) + 1) / (total["yes"] + 2))
            - F.log((F.sum((1 - F.col("q")) * F.col("n")) + 1) / (total["no"] + 2))
        ).alias("form_odds")
    )
    odds = F.log(F.col("q") / (1 - F.col("q") + 1e-12)) + F.col("form_odds")
    kept = soft.join(F.broadcast(forms), "form").where(odds > 0).select(F.concat_ws("/", *VOTES, "form"))
    return sorted(r[0] for r in kept.collect())


def personal_data_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data of every whole text: ``(id, exact, added)``, one row per input row.

    ``exact`` holds the spans of the exact patterns by kind, then start, and
    ``added`` the candidates that the classifier accepts, by start; both as
    ``(start, end, kind, ...)`` in code points, end exclusive. NULL and empty
    texts have no spans; a collection without candidates adds none.
    """
    checkpoint_root(docs.sparkSession)
    spans = candidate_spans(docs, id_column, text_column).checkpoint()
    every = spans.select(F.explode(F.concat("exact", "weak")).alias("s")).select("s.*")
    accepted = F.array(*map(F.lit, accepted_patterns(every))).cast("array<string>")
    added = F.filter(
        "weak", lambda s: F.array_contains(accepted, F.concat_ws("/", *(s[v].cast("string") for v in VOTES), s["form"]))
    )
    return spans.select(F.col("_id").alias(id_column), "exact", F.array_sort(added).alias("added"))
