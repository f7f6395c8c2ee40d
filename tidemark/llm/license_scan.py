"""Licence detection by matching digests of canonicalised text.

Canonicalisation removes differences between copies of a licence that do not affect its meaning.
The result must match a known text exactly: changing a single word prevents a match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_set,
    concat,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    regexp_replace,
    replace,
    sort_array,
    split,
    transform,
    when,
)

from tidemark.llm.frames import sha256, materialise, select_texts
from tidemark.llm.license_catalog import builtin_licenses

MAX_BROADCAST_DIGESTS = 200_000

# Maps spelling variants and equivalent words to their canonical form.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
}

# Lines may start with comment markers. A copyright line must continue with a symbol, a year or a
# placeholder, which distinguishes it from a sentence about copyright.
_LINE_START = r"(?md)^[^\p{L}\p{N}\n]*?"
_COPYRIGHT_LINE = (
    _LINE_START + r"(?:copyright:?\h*(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\h*\d{4}).*"
    r"(?:\n[^\p{L}\p{N}\n]*all rights reserved)?"
)
_LIST_MARK = _LINE_START + r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\h"


def normalise_lines(text: Column) -> Column:
    """Reduce each line to lower-case letters and digits, using canonical spellings.

    Copyright lines are blanked and list numbering is removed.
    """
    text = regexp_replace(lower(text), f"{_COPYRIGHT_LINE}|{_LIST_MARK}", "")
    text = regexp_replace(
        replace(text, lit("&"), lit(" and ")), r"[^\p{L}\p{N}\n ]+", " "
    )
    spelling_map = map_from_arrays(lit([*SPELLINGS]), lit([*SPELLINGS.values()]))
    words = transform(
        split(replace(text, lit("\n"), lit(" \n ")), " "),
        lambda word: when(word.isin(*SPELLINGS), spelling_map[word]).otherwise(word),
    )
    return array_join(words, "")


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Look up each text, and each of its paragraphs and lines, in a catalog of known texts.

    The catalog has `license` and `text` columns and defaults to `builtin_licenses`. Returns
    `doc_id`, the full text's `canonical_sha256`, the `license` matching the full text, if any, and
    the sorted `licenses` matching the text or any of its parts. If several licences have the same
    canonical text, the name that sorts first is used.

    Null texts, empty texts and texts with an empty canonical form never match. Rows with a null id
    are dropped, duplicate ids count once, extra columns are ignored, and empty input produces
    empty output.
    """
    digest_lookup = _build_digest_lookup(
        builtin_licenses(docs.sparkSession) if catalog is None else catalog
    )
    if digest_lookup.count() <= MAX_BROADCAST_DIGESTS:
        digest_lookup = broadcast(digest_lookup)
    lines = col("lines")
    is_full_text = col("part") == 0
    parts = concat(array(lines), split(lines, "\n\n+"), split(lines, "\n"))
    return (
        select_texts(docs)
        .select("doc_id", normalise_lines(col("text")).alias("lines"))
        .select("doc_id", posexplode(array_distinct(parts)).alias("part", "lines"))
        .select("doc_id", "part", sha256(_remove_newlines(lines)).alias("digest"))
        .join(digest_lookup, "digest", "left")
        .filter(is_full_text | col("license").isNotNull())
        .groupBy("doc_id")
        .agg(
            lower(F.hex(F.max(when(is_full_text, col("digest"))))).alias(
                "canonical_sha256"
            ),
            F.max(when(is_full_text, col("license"))).alias("license"),
            sort_array(collect_set("license")).alias("licenses"),
        )
    )


def _remove_newlines(lines: Column) -> Column:
    return replace(lines, lit("\n"))


def _build_digest_lookup(catalog: DataFrame) -> DataFrame:
    canonical_text = _remove_newlines(normalise_lines(col("text")))
    return materialise(
        catalog.select("license", sha256(canonical_text).alias("digest"))
        .filter(col("digest") != sha256(lit("")))
        .groupBy("digest")
        .agg(F.min("license").alias("license"))
    )
