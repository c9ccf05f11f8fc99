"""Recognise texts that are a known licence in full.

Licence files differ in case, punctuation, line breaks, copyright lines and a few
spellings without differing in meaning. Both the known licences and the documents
are brought to one canonical form; equal digests then mean equal licences, so the
whole scan is one hash join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spellings that licence matching treats as the same word.
SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "honour": "honor",
    "judgement": "judgment",
    "labour": "labor",
    "modelled": "modeled",
    "noncommercial": "non commercial",
    "organisation": "organization",
    "organisations": "organizations",
    "programme": "program",
    "recognised": "recognized",
    "utilisation": "utilization",
    "wilful": "willful",
    "per cent": "percent",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
}

# A line that states who holds the copyright, or one that reserves all rights. Each part stays on
# its line, and the possessive ones give nothing back, so a line is read only a few times.
NO_WORD = r"[^\p{L}\p{N}\r\n(©]*+"
COPYRIGHT_LINE = (
    rf"(?m)^{NO_WORD}(?:copyright\b[\t ]*+(?:\(c\)|[©\d:<\[])|\(c\)[\t ]|©|all rights reserved[^\p{{L}}\p{{N}}\r\n]*+$)[^\r\n]*+"
)


def canonical(text: Column) -> Column:
    """Lower-case words separated by single blanks, without copyright lines."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    text = F.concat(F.lit(" "), F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    # Only texts that hold an odd spelling are rewritten.
    odd = text.rlike(" (" + "|".join(SPELLINGS) + ") ")
    same = reduce(lambda t, s: F.replace(t, F.lit(f" {s[0]} "), F.lit(f" {s[1]} ")), SPELLINGS.items(), text)
    return F.trim(F.when(odd, same).otherwise(text))


def digest(text: Column) -> Column:
    """Digest of the canonical form; null for texts without any word."""
    return F.sha2(F.nullif(canonical(text), F.lit("")), 256)


def find_licenses(
    documents: DataFrame,
    licenses: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    license_id: str = "license_id",
    license_text: str = "text",
) -> DataFrame:
    """The licence that each whole text is, if any.

    Returns one row per input row: ``doc_id``, ``digest`` and ``license_id``.
    Null, empty and wordless texts have no digest and match nothing. Of known
    licences with one canonical form the smallest id is given. Repeated rows are
    answered alike; other columns are ignored.
    """
    known = (
        licenses.select(digest(F.col(license_text)).alias("known"), F.col(license_id).alias("license_id"))
        .where("known IS NOT NULL")
        .groupBy("known")
        .agg(F.min("license_id").alias("license_id"))
    )
    seen = documents.select(F.col(doc_id).alias("doc_id"), digest(F.col(text)).alias("digest"))
    return seen.join(known, seen["digest"] == known["known"], "left").select("doc_id", "digest", "license_id")
