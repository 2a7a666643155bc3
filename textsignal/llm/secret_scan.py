"""Secret scans: fixed rules for keys and passwords, and a test for strings that look random.

Two character Markov models, one of random strings and one of the ordinary identifiers of the
corpus, give every long token a log-likelihood ratio. Tokens that are far likelier to be random
than ordinary are reported beside what the rules find. All of it is column expressions.

Very long texts are worked on in parts, so that neither an endless token nor a text full of secrets
takes time that grows with the square of its length.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsignal.llm.tables import packed, unpacked

ASSIGNED = (
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = "AKIA[A-Z0-9]+"
HEX_RUN = "[0-9a-f]+"
#: Tokens that the Markov models judge.
TOKEN = "[A-Za-z0-9+/_=-]{16,}"
IDENTIFIER = "[A-Za-z][A-Za-z0-9_-]{7,}"

#: Rules in the order in which spans of one start are listed: name, pattern, the group that must
#: have a least length, and that length.
RULES = (("assign", ASSIGNED, 2, 6), ("access", ACCESS_KEY, 0, 20), ("hex", HEX_RUN, 0, 24))
RANDOM = "random"

#: A token counts as random from this log-likelihood ratio on, averaged over its characters.
THRESHOLD = 2.0
#: Documents whose identifiers the model of ordinary text learns from, at most about this many.
TRAINING_TEXTS = 10_000
RANDOM_SAMPLES = 5_000
_CODES = 128
#: Elements that one pass over a part of an array takes.
_PART = 256


def labelled_tokens(docs: DataFrame, text: str = "text", bound: int = TRAINING_TEXTS) -> DataFrame:
    """Samples (token, is_random) to learn from.

    Random ones are digests in hex and base 64. Ordinary ones are the identifiers of about ``bound``
    documents, chosen by a hash of their text, without those that a rule would report.
    """
    share = bound / max(docs.count(), 1)
    slot = F.pmod(F.xxhash64(F.col(text)), F.lit(1 << 30)) / float(1 << 30)
    word = F.explode(F.regexp_extract_all(F.col(text), F.lit(f"({IDENTIFIER})"), F.lit(1)))
    reported = F.col("token").rlike("^(AKIA[A-Z0-9]{16}|[0-9a-f]{24})")
    ordinary = docs.where(slot < share).select(word.alias("token")).where(~reported)
    digest = F.sha2(F.col("id").cast("string"), 256)
    drawn = docs.sparkSession.range(RANDOM_SAMPLES).select(
        F.explode(F.array(digest, F.base64(F.unhex(digest)))).alias("token")
    )
    return ordinary.withColumn("is_random", F.lit(False)).unionByName(
        drawn.withColumn("is_random", F.lit(True))
    )


def fit_randomness(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random to ordinary, of each character following another.

    Entry ``128 * a + b`` is for ASCII codes a and b. Counts start at one half, so that with
    few samples, or none, the ratios stay near zero. Pairs with one of ``+/=`` tell nothing, because
    ordinary identifiers never hold them but paths and formulas do; their ratio is zero.
    """
    at = F.explode(F.sequence(F.lit(1), F.length("token") - 1))
    pairs = (
        samples.where(F.length("token") > 1)
        .select("token", "is_random", at.alias("at"))
        .groupBy(F.expr("substr(token, at, 2)").alias("pair"))
        .agg(
            F.count_if("is_random").alias("random"),
            F.count_if(~F.col("is_random")).alias("ordinary"),
        )
        .where(F.col("pair").rlike("^[\\x21-\\x7E]{2}$"))
    )
    counts = {row.pair: (row.random, row.ordinary) for row in pairs.collect()}
    ratios = [0.0] * (_CODES * _CODES)
    alphabet = [chr(c) for c in range(_CODES) if chr(c).isalnum() or chr(c) in "_-"]
    for a in alphabet:
        of_a = [counts.get(a + b, (0, 0)) for b in alphabet]
        random, ordinary = (sum(c[k] for c in of_a) + len(alphabet) / 2 for k in (0, 1))
        for b, (r, o) in zip(alphabet, of_a):
            ratios[_CODES * ord(a) + ord(b)] = math.log((r + 0.5) / random * ordinary / (o + 0.5))
    return ratios


def randomness(token: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a token, averaged over its pairs of characters."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    # Code 0 is in no token, and its ratios are 0.
    begin = F.struct(F.lit(0).alias("code"), F.lit(0.0).alias("total"))

    def step(seen: Column, character: Column) -> Column:
        code = F.ascii(character)
        ratio = F.get(table, seen["code"] * _CODES + code)
        return F.struct(code.alias("code"), (seen["total"] + ratio).alias("total"))

    total = F.aggregate(F.split(token, ""), begin, step, lambda seen: seen["total"])
    return total / (F.length(token) - 1)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _parts(items: Column) -> Column:
    """The array cut into arrays of ``_PART`` elements."""

    def cut(whole: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(_PART))
        return F.transform(starts, lambda at: F.slice(whole, at, _PART))

    return _bound(items, cut)


def _no_spans() -> Column:
    return F.array().cast("array<struct<start: int, rank: int, end: int>>")


def _collect_spans(
    items: Column,
    begin: dict[str, Column],
    add: Callable[[Column, Column], Column],
    finish: Callable[[Column], Column] = lambda seen: seen["spans"],
) -> Column:
    """Aggregate whose state holds the fields of ``begin`` and a growing array ``spans``.

    Spark copies the state at every step, so spans are gathered for each part first.
    """

    def add_part(seen: Column, part: Column) -> Column:
        carried = [seen[name].alias(name) for name in begin]

        def joined(end: Column) -> Column:
            spans = F.concat(seen["spans"], end["spans"]).alias("spans")
            return F.struct(*[end[name].alias(name) for name in begin], spans)

        return F.aggregate(part, F.struct(*carried, _no_spans().alias("spans")), add, joined)

    first = F.struct(*[value.alias(name) for name, value in begin.items()], _no_spans().alias("spans"))
    return F.aggregate(_parts(items), first, add_part, finish)


def _spans(text: Column, pattern: str, rank: int, accepted: Column) -> Column:
    """Spans (start, rank, end) of the leftmost non-overlapping matches that are accepted.

    ``accepted`` holds a boolean per match. The texts between matches give the positions.
    """
    zipped = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        accepted.alias("accepted"),
    )

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        spans = F.when(part["accepted"], F.concat(seen["spans"], F.array(span)))
        return F.struct(end.alias("at"), F.coalesce(spans, seen["spans"]).alias("spans"))

    found = _collect_spans(zipped, {"at": F.lit(0)}, add)
    return F.when(text.rlike(pattern), found).otherwise(_no_spans())


def _without_touched(spans: Column) -> Column:
    """Drop the random spans that overlap one of a rule; ``spans`` are sorted by start.

    A random span waits until the next span shows that no rule begins inside it.
    """

    def add(seen: Column, span: Column) -> Column:
        by_rule = span["rank"] < len(RULES)
        clear = F.filter(seen["waiting"], lambda w: ~by_rule | (w["end"] <= span["start"]))
        reported = F.when(by_rule, F.array(span)).otherwise(_no_spans())
        waits = ~by_rule & (span["start"] >= seen["rule_end"])
        rule_end = F.when(by_rule, F.greatest(seen["rule_end"], span["end"]))
        return F.struct(
            F.coalesce(rule_end, seen["rule_end"]).alias("rule_end"),
            F.when(waits, F.array(span)).otherwise(_no_spans()).alias("waiting"),
            F.concat(seen["spans"], clear, reported).alias("spans"),
        )

    begin = {"rule_end": F.lit(0), "waiting": _no_spans()}
    return _collect_spans(spans, begin, add, lambda seen: F.concat(seen["spans"], seen["waiting"]))


def _rule_spans(text: Column, rank: int) -> Column:
    _, pattern, group, least = RULES[rank]
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # A run that is matched in full either has the least length or has no match at all, so the
    # length can be part of the pattern, which then skips the many short runs.
    if group == 0:
        head = pattern[: pattern.rindex("[")]
        pattern = f"{pattern[:-1]}{{{least - len(head)},}}"
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return _spans(text, pattern, rank, F.transform(values, lambda v: F.length(v) >= least))


def secrets_in(text: Column, ratios: list[float], threshold: float = THRESHOLD) -> Column:
    """Array of (kind, start, end), sorted by start, with the secrets of a text.

    Positions count code points and the end is exclusive. Kinds are those of ``RULES``, whose
    spans may overlap each other, and ``random`` for tokens that no rule touches. A null text has
    no secrets.
    """
    names = [name for name, *_ in RULES] + [RANDOM]
    content = F.coalesce(text, F.lit(""))
    tokens = F.regexp_extract_all(content, F.lit(TOKEN), F.lit(0))
    likely = F.transform(tokens, lambda t: randomness(t, ratios) >= threshold)
    by_rule = [_rule_spans(content, rank) for rank in range(len(RULES))]
    spans = F.array_sort(F.concat(*by_rule, _spans(content, TOKEN, len(RULES), likely)))
    kinds = F.array(*[F.lit(name) for name in names])
    return F.transform(
        _without_touched(spans),
        lambda s: F.struct(
            F.get(kinds, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")
        ),
    )


def find_secrets(
    docs: DataFrame, ratios: list[float], text: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """``docs`` with a column ``secrets``, as ``secrets_in`` gives them.

    All rows and columns stay, but a column called ``secrets`` gives way.
    """
    held = packed(docs, F.col(text).alias("text"))
    return unpacked(held, "secrets", secrets_in(F.col("text"), ratios, threshold))


def redact_secrets(
    docs: DataFrame, ratios: list[float], text: str = "text", mark: str = "[REDACTED]"
) -> DataFrame:
    """Replace every secret in the text by ``mark``; all rows and columns stay.

    Overlapping secrets become one mark. Texts without secrets, null ones too, are unchanged.
    """
    content = F.col("text")
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("texts"))

    def cut_part(seen: Column, part: Column) -> Column:
        """Add the text from where the last part ended up to the last secret of this one."""
        stop = F.get(part, F.size(part) - 1)["start"]
        passage = F.substr(content, seen["at"] + 1, F.greatest(stop - seen["at"], F.lit(0)))

        def cut(within: Column) -> Column:
            def add(done: Column, span: Column) -> Column:
                kept = F.substr(within, done["at"] - seen["at"] + 1, span["start"] - done["at"])
                out = F.when(span["start"] >= done["at"], F.concat(done["out"], kept, F.lit(mark)))
                return F.struct(
                    F.greatest(done["at"], span["end"]).alias("at"),
                    F.coalesce(out, done["out"]).alias("out"),
                )

            start = F.struct(seen["at"].alias("at"), F.lit("").alias("out"))
            return F.aggregate(
                part,
                start,
                add,
                lambda end: F.struct(
                    end["at"].alias("at"), F.array_append(seen["texts"], end["out"]).alias("texts")
                ),
            )

        return _bound(passage, cut)

    clean = F.aggregate(
        _parts(F.col("secrets")),
        begin,
        cut_part,
        lambda seen: F.concat(F.array_join(seen["texts"], ""), F.substr(content, seen["at"] + 1)),
    )
    found = packed(docs, F.col(text).alias("text")).withColumn("secrets", secrets_in(content, ratios))
    redacted = F.when(F.size("secrets") > 0, clean).otherwise(content)
    return found.select(
        *[(redacted if name == text else F.col("row")[name]).alias(name) for name in docs.columns]
    )
