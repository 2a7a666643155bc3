"""Licence scans: look up the digest of a text's canonical form among those of known licences.

The canonical form leaves out what differs between copies of one licence: case, punctuation, line
breaks, list markers, copyright lines, postal addresses and variant spellings. Two texts are the same licence exactly when their
canonical forms are equal, so the lookup is a hash join and needs no similarity measure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsignal.llm.licence_texts import LICENCES, NOTICES, long_licences

#: Variant spellings, each with the one it is replaced by, in lower case.
SPELLINGS = {
    "licence": "license",
    "sub-license": "sublicense",
    "sub license": "sublicense",
    "non-commercial": "noncommercial",
    "acknowledgement": "acknowledgment",
    "favour": "favor",
    "fulfil ": "fulfill ",
    "merchantibility": "merchantability",
    "copyright owner": "copyright holder",
    "https:": "http:",
    "©": "(c)",
}
#: Lines that name a holder. Lines of running text can begin with the same words, but go on otherwise.
COPYRIGHT_LINE = (
    r"(?m)^[^\w\n]*((?i:copyright)[ \t]+(?!(?!by )[a-z]|(?i:holders?|owners?|notices?|laws?|licen[cs]es?)\b).*"
    r"|(?i:\(c\))[ \t]*(\d{4}|by |[<\[]).*|©.*|(?i:all rights reserved)[^\w\n]*+)$"
)
#: Numbers and letters of list items, anywhere, as a new line break can put any word first in its line.
LIST_MARKER = r"(?<![^ ])(?<!version )\(?(\d{1,2}|[a-z]|[ivx]{2,4})[.)] "
#: The Free Software Foundation has moved, and its licences name its address.
ADDRESS = r"(51 franklin|59 temple|675 mass)[^.]{1,60}usa\b"


def canonical(text: Column) -> Column:
    """Canonical form of a licence text; null counts as empty."""
    form = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), COPYRIGHT_LINE, " "))
    form = F.regexp_replace(form, r"\s+", " ")
    for left_out in (LIST_MARKER, ADDRESS):
        form = F.regexp_replace(form, left_out, " ")
    for variant, spelling in SPELLINGS.items():
        form = F.replace(form, F.lit(variant), F.lit(spelling))
    return F.trim(F.regexp_replace(form, r"[^\p{L}\p{N}]+", " "))


def known_licences(spark: SparkSession) -> DataFrame:
    """Licence name and text of the full licences and one-line notices that the library knows."""
    rows = [(name, text) for texts in (LICENCES, long_licences(), NOTICES) for name, text in texts]
    return spark.createDataFrame(rows, "licence string, text string")


def _digests(known: DataFrame) -> DataFrame:
    digest = F.sha2(canonical(F.col("text")), 256)
    return known.groupBy(digest.alias("digest")).agg(F.min("licence").alias("licence"))


def find_licences(
    docs: DataFrame, known: DataFrame, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Per document ``digest`` of its canonical form, ``licence`` if the whole text is a known one,
    and ``notices``, the known licences that a line of it consists of.

    Texts without words have no licence. Rows that repeat a key have the notices of all of them;
    those with a null key have none.
    """
    digests = _digests(known.where(canonical(F.col("text")) != ""))
    whole = docs.select(F.col(key), F.sha2(canonical(F.col(text)), 256).alias("digest"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("(?i)licen[cs]e"))
    notices = (
        docs.select(F.col(key), F.explode(lines).alias("line"))
        .select(key, F.sha2(canonical(F.col("line")), 256).alias("digest"))
        .join(digests, "digest")
        .groupBy(key)
        .agg(F.sort_array(F.collect_set("licence")).alias("notices"))
    )
    return (
        whole.join(digests, "digest", "left")
        .join(notices, key, "left")
        .select(key, "digest", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
    )
