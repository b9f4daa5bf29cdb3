"""Licence detection by Dice coefficient over word bigrams, using only built-in Spark functions.

A notice is a small part of its document, so templates are compared with passages. Sets of a and b
bigrams reach a coefficient of t only if a * t <= b * (2 - t) and vice versa. These size bounds limit
the passage length, prune templates that are too long for a text, and guarantee that every match
contains one of a few anchor bigrams. A template is evaluated only where one of its anchors occurs
in the text.

Notices for different licences share most of their words, so a match must also contain the bigrams
of the licence name and version, and only the best of any overlapping matches is kept. Each text is
split once into chunks of bounded size, so the cost is linear in its length.
"""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    array_remove,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    exists,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from gridload.functions.numbers import ceil_div, int_div
from gridload.llm.license_templates import (
    CATEGORIES,
    DEFAULT_TEMPLATES,
    LicenseTemplate,
)
from gridload.llm.rows import select_id_and_text
from gridload.operators.joins import join_on
from gridload.scratch import checkpoint

# Limit on total template size, since templates are broadcast.
MAX_TEMPLATE_CHARS = 5_000_000
# Optional words that vary between notices for the same licence.
STOP_WORDS = ("a", "an", "the", "terms", "of", "either", "gnu", "v", "version")
# Number of words after a passage to search for one of the template's ``followed_by`` words.
LOOKAHEAD_WORDS = 6

_TEMPLATES_SCHEMA = """array<struct<template: int, license: string, category: string, text: string,
    required: array<string>, followed_by: string>>"""
# A run of letters, or a number without its trailing ".0".
_WORD = r"(\p{L}++|\p{N}++(?:\.[1-9]\p{N}*+)?)(?:\.0\b)?"
_SPELLING_REPLACEMENTS = {"licenc": "licens", "gplv": "gpl "}
_SPDX_TAG = "spdx-license-identifier:"
# An identifier following the tag or the previous match, plus the operator after it.
_SPDX_OPERAND = (
    rf"((?:{_SPDX_TAG}|\G(?!^))[ (]*+[\w.+-]++(?: with [\w.-]++)?\)*+) (?:or|and) "
)


def find_license_matches(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    percent: int = 80,
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``category`` and the best ``dice`` per document and licence.

    A passage matches if its Dice coefficient reaches ``percent``, it meets the template's
    requirements, and it is not preceded by "not". Ties go to the most restrictive licence, then the
    last by name. Matching ignores case, punctuation, line breaks and ``STOP_WORDS``, and accepts
    the British spelling "licence". An SPDX expression matches every licence it names.
    """
    if not 1 <= percent <= 100:
        raise ValueError("the percentage must be from 1 to 100")
    catalogue = checkpoint(
        _build_template_catalogue(docs.sparkSession, templates, percent)
    )
    anchors = checkpoint(_select_anchor_bigrams(catalogue))
    keywords, max_length = anchors.agg(collect_set("cue"), F.max("longest")).first()
    candidates = (
        _extract_bigram_contexts(
            select_id_and_text(docs), keywords, (max_length or 0) + LOOKAHEAD_WORDS + 2
        )
        .join(broadcast(anchors.drop("longest")), "bigram")
        .join(broadcast(catalogue.drop("words")), "template")
        .filter(F.size("bigrams") >= col("least"))
    )
    return (
        _resolve_overlapping_matches(
            _filter_matches(_align_passages(candidates), percent)
        )
        .groupBy("doc_id", "license", "category")
        .agg(F.max("dice").alias("dice"))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    percent: int = 80,
) -> DataFrame:
    """Return ``doc_id`` and the sorted ``licenses`` from ``find_license_matches`` per input row.

    ``license``, ``category`` and ``dice`` describe the most restrictive match, with ties broken by
    highest similarity. For null or unmatched texts they are null and ``licenses`` is empty.
    """
    ranked_match = struct(
        _restrictiveness_rank(col("category")), "dice", "license", "category"
    )
    doc_licenses = (
        find_license_matches(docs, templates, percent)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set("license")).alias("all"),
            F.max(ranked_match).alias("main"),
        )
    )
    return join_on(
        select_id_and_text(docs).select("doc_id"), doc_licenses, ["doc_id"], "left"
    ).select(
        "doc_id",
        coalesce("all", array()).alias("licenses"),
        *(f"main.{name}" for name in ("license", "category", "dice")),
    )


def _pushdown_barrier(value: Column) -> Column:
    """Wrap a value in a generator to block predicate pushdown, which would recompute it."""
    return explode(array(value))


def _tokenize_words(text: Column) -> Column:
    normalized = lower(text)
    for spelling, replacement in _SPELLING_REPLACEMENTS.items():
        normalized = replace(normalized, lit(spelling), lit(replacement))
    tagged = regexp_replace(normalized, _SPDX_OPERAND, f"$1 {_SPDX_TAG} ")
    expanded = when(normalized.contains(_SPDX_TAG), tagged).otherwise(normalized)
    return regexp_extract_all(expanded, lit(_WORD))


def _remove_stop_words(words: Column) -> Column:
    return reduce(array_remove, STOP_WORDS, words)


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _hash_bigrams(hashes: Column) -> Column:
    n_bigrams = greatest(F.size(hashes) - 1, lit(0))
    left_hashes = F.slice(hashes, 1, n_bigrams)
    right_hashes = F.slice(hashes, 2, n_bigrams)
    return zip_with(
        left_hashes, right_hashes, lambda left, right: xxhash64(left, right)
    )


def _restrictiveness_rank(category: Column) -> Column:
    """Return the position in ``CATEGORIES``. Unlisted categories rank as most restrictive."""
    position = nullif(array_position(lit(list(CATEGORIES)), category), lit(0))
    return coalesce(position, lit(len(CATEGORIES) + 1)).alias("strictness")


def _build_template_catalogue(
    spark: SparkSession, templates: Sequence[LicenseTemplate], percent: int
) -> DataFrame:
    """Build template rows with minimum overlap (``least``) and maximum match length (``longest``)."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_CHARS} characters"
        )

    def extract_bigrams(text: Column) -> Column:
        return _hash_bigrams(_hash_words(_remove_stop_words(_tokenize_words(text))))

    templates_json = json.dumps(
        [{"template": i, **template._asdict()} for i, template in enumerate(templates)]
    )
    size = F.size("wording").cast("long")
    length = F.size("words") - 1
    max_size = int_div(size * (200 - percent), percent)
    return (
        spark.range(1, numPartitions=1)
        .select(inline(from_json(lit(templates_json), _TEMPLATES_SCHEMA)))
        .withColumn("words", _remove_stop_words(_tokenize_words(col("text"))))
        .withColumn("wording", array_distinct(_hash_bigrams(_hash_words(col("words")))))
        .withColumn("required", flatten(transform("required", extract_bigrams)))
        .withColumn("followed_by", _hash_words(_tokenize_words(col("followed_by"))))
        .withColumn("strictness", _restrictiveness_rank(col("category")))
        .withColumn("least", ceil_div(size * percent, 200 - percent))
        .withColumns(
            {"length": length, "longest": (length + max_size - size).cast("int")}
        )
        .drop("text")
    )


def _select_anchor_bigrams(catalogue: DataFrame) -> DataFrame:
    """Select each template's anchor bigrams, with position (``place``) and prefilter word (``cue``).

    One required bigram suffices, so use the one found in the fewest templates. If none is required,
    select enough that every match must contain one, preferring longer words because they are rarer.
    """
    no_required = F.size("required") == 0
    by_template = Window.partitionBy("template")
    words = (get("words", col("place") + offset).alias("word") for offset in (0, 1))
    longer_word = greatest(
        *(struct(F.length(word).alias("length"), word) for word in words)
    )
    bigrams = catalogue.select(
        "*", posexplode(_hash_bigrams(_hash_words("words"))).alias("place", "bigram")
    )
    frequency = count("*").over(Window.partitionBy("bigram"))
    n_anchors = when(no_required, F.size("wording") - col("least") + 1).otherwise(1)
    return (
        bigrams.filter(no_required | array_contains("required", col("bigram")))
        .withColumn(
            "commonness", when(no_required, -longer_word.length).otherwise(frequency)
        )
        .withColumn(
            "cue",
            when(no_required, longer_word)
            .otherwise(F.max(longer_word).over(by_template))
            .word,
        )
        .withColumn(
            "rank", dense_rank().over(by_template.orderBy("commonness", "bigram"))
        )
        .filter(col("rank") <= n_anchors)
        .select("template", "longest", "place", "bigram", "cue")
    )


def _extract_bigram_contexts(
    docs: DataFrame, keywords: Sequence[str], context_size: int
) -> DataFrame:
    """Explode texts containing a keyword into each ``bigram`` and its index ``at`` in ``bigrams``.

    The context ``bigrams`` and word ``hashes`` start at ``offset`` and span ``context_size`` each way.
    """

    def build_chunk(start: Column) -> Column:
        offset = greatest(start - context_size, lit(0))
        hashes = F.slice("hashes", offset + 1, start - offset + 2 * context_size).alias(
            "hashes"
        )
        return struct(offset.alias("offset"), (start - offset).alias("lead"), hashes)

    starts = sequence(lit(0), F.size("hashes") - 1, lit(context_size))
    chunk_bigrams = posexplode(F.slice("bigrams", col("lead") + 1, context_size)).alias(
        "at", "bigram"
    )
    return (
        docs.withColumn("words", _pushdown_barrier(_tokenize_words(col("text"))))
        .filter(exists("words", lambda word: word.isin(keywords)))
        .withColumn("text_hash", xxhash64("text"))
        .withColumn(
            "hashes", _pushdown_barrier(_hash_words(_remove_stop_words(col("words"))))
        )
        .select("doc_id", "text_hash", inline(transform(starts, build_chunk)))
        .withColumn("bigrams", _pushdown_barrier(_hash_bigrams(col("hashes"))))
        .select("*", chunk_bigrams)
        .withColumn("at", col("at") + col("lead"))
    )


def _align_passages(candidates: DataFrame) -> DataFrame:
    """Align each template on its anchor and locate the ``first`` and ``last`` shared bigrams.

    To allow for inserted words, also try extending the window left or right to the upper size bound.
    """
    aligned_start = col("at") - col("place")
    slack = col("longest") - col("length")

    def build_window(before: Column | int, after: Column | int) -> Column:
        start = greatest(aligned_start - before, lit(0))
        bigrams = F.slice(
            "bigrams", start + 1, aligned_start + col("length") + after - start
        )
        return struct(start.alias("start"), bigrams.alias("window"))

    def locate_shared_bigram(index: int) -> Column:
        window_position = array_position("window", try_element_at("common", lit(index)))
        return col("start") + window_position.cast("int") - 1

    return (
        candidates.filter(
            ~get("hashes", aligned_start - 1).eqNullSafe(xxhash64(lit("not")))
        )
        .select(
            "*",
            inline(
                array(
                    build_window(0, 0), build_window(slack, 0), build_window(0, slack)
                )
            ),
        )
        .withColumn("common", _pushdown_barrier(array_intersect("window", "wording")))
        .filter(F.size("common") >= col("least"))
        .withColumns(
            {"first": locate_shared_bigram(1), "last": locate_shared_bigram(-1)}
        )
    )


def _filter_matches(passages: DataFrame, percent: int) -> DataFrame:
    """Keep matching passages and add ``dice`` and ``agreement`` (shared minus unshared bigrams)."""
    first, last = col("first"), col("last")
    passage_size = F.size(
        array_distinct(F.slice("bigrams", first + 1, last - first + 1))
    )
    n_shared = F.size("common").cast("long")
    total_size = passage_size.cast("long") + F.size("wording")
    lookahead = F.slice("hashes", last + 3, LOOKAHEAD_WORDS)
    return (
        passages.filter(F.size(array_except("required", "common")) == 0)
        .filter((F.size("followed_by") == 0) | arrays_overlap(lookahead, "followed_by"))
        .filter(200 * n_shared >= percent * total_size)
        .withColumns(
            {"dice": 2 * n_shared / total_size, "agreement": 3 * n_shared - total_size}
        )
    )


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Keep a match only if it has the highest ``agreement`` of all matches covering its midpoint."""
    first = col("offset") + col("first")
    last = col("offset") + col("last")
    is_middle = (col("position") == int_div(first + last, 2)).alias("is_middle")
    ranked_match = struct(
        "agreement", "dice", "strictness", "license", "category", is_middle
    )
    return (
        matches.withColumn("position", explode(sequence(first, last)))
        .groupBy("doc_id", "text_hash", "position")
        .agg(F.max(ranked_match).alias("reading"))
        .filter("reading.is_middle")
        .select("doc_id", "reading.*")
    )
