"""Licence texts found by canonical digest.

A text is reduced to a form that copies of one licence share whatever their
case, punctuation, line breaks, copyright lines and spelling, and the digest of
the whole is looked up among those of known licences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sensorline.llm.license_texts import LONG_TEXT_DIGESTS, TEXTS

#: A line that only names the licence or its copyright holders; it differs from copy to copy.
COPYRIGHT_LINE = (r"(?im)^[^\p{L}\p{N}\n]*(?:(?:portions\s+)?copyright\s*(?:\(c\)|©|\d|<|\[|by\b|holders?:).*"
                  r"|(?:\(c\)|©)\s*(?:copyright|\d).*|all rights reserved\W*|(?:the\s+)?[\p{L}\p{N}. -]{1,40}\s+licen[cs]e(?:\s+\([^)\n]*\))?\W*)$")
#: Spellings that licences treat as equal, after lower-casing, as whole words.
EQUIVALENTS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "cancelled": "canceled", "catalogue": "catalog",
    "centre": "center", "copyright owner": "copyright holder", "favour": "favor", "favourite": "favorite",
    "fulfil": "fulfill", "fulfilment": "fulfillment", "initialise": "initialize", "judgement": "judgment",
    "labelling": "labeling", "labour": "labor", "licence": "license", "maximise": "maximize", "modelled": "modeled",
    "modelling": "modeling", "non infringement": "noninfringement", "offence": "offense", "optimise": "optimize",
    "organisation": "organization", "organise": "organize", "owner": "holder", "practise": "practice", "programme": "program",
    "realise": "realize", "recognise": "recognize", "signalling": "signaling", "sub license": "sublicense", "sublicence": "sublicense",
    "utilisation": "utilization", "whilst": "while", "wilful": "willful",
}


def canonical(text: Column) -> Column:
    """text as lower-case words with single spaces, without copyright lines, one spelling for each word."""
    plain = F.regexp_replace(text, COPYRIGHT_LINE, " ")
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(plain), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for spelling, usual in EQUIVALENTS.items():
        plain = F.replace(plain, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.trim(plain)


def known_digests(spark: SparkSession, texts: dict[str, str] = TEXTS, digests: dict[str, str] = LONG_TEXT_DIGESTS) -> DataFrame:
    """(license, digest) of known licences, given by text or by the digest of the canonical text.

    Different names for one digest give the first name.
    """
    known = spark.createDataFrame(sorted(texts.items()), "license string, text string") \
        .select("license", F.sha2(canonical(F.col("text")), 256).alias("digest"))
    known = known.union(spark.createDataFrame(sorted(digests.items()), known.schema))
    return known.groupBy("digest").agg(F.min("license").alias("license"))


def licensed(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, digest, license) of each row of docs; license is null where the text isn't a known licence.

    A null text, and one without letters or digits, has no digest. Texts that hold
    more than the licence don't match. Repeated rows each get their row.
    """
    form = canonical(F.coalesce("text", F.lit("")))
    return docs.select("doc_id", form.alias("form")) \
        .select("doc_id", F.when(F.col("form") != "", F.sha2("form", 256)).alias("digest")) \
        .join(known, "digest", "left").select("doc_id", "digest", "license")
