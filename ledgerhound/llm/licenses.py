"""Licence notice detection using only native Spark expressions.

A few fixed phrases are located by exact word match. In addition, a text block matches a notice template if it contains
enough of the template's distinct words, in any order. This set-similarity join is exact: words are ordered by their
frequency in the corpus, and pairs are pruned by the prefix, length and positional filters of Xiao et al., "Efficient
similarity joins for near duplicate detection" (2008), none of which introduces false negatives.
"""

import json
import math
import re
import string
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    flatten,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from ledgerhound.plans.lineage import stage

# Any ASCII character other than a digit or lower-case letter is a word delimiter.
_WORD_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Split blocks at blank lines and lines that end a sentence, so that a line-wrapped notice stays in one block.
_BLOCK_SEPARATOR = r"[.!?\n][ \t\r]*+\n"

CONTAINMENT_THRESHOLD = 0.9
# Caps the size of the template catalogue, which is broadcast.
MAX_TEMPLATE_WORDS = 100_000

# Maps each phrase to its label.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# (label, standard notice text) pairs. Templates that differ by a single word are kept under ten words, so that the
# default threshold requires that word to match.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Apache License, Version 2.0"),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("bsd", "under the BSD License"),
    ("bsd", "SPDX-License-Identifier: BSD"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("gfdl", "GNU Free Documentation License"),
    ("gpl", "GNU General Public License"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
    ),
    ("mpl-2.0", "Mozilla Public License 2.0"),
    ("reserved", "Copyright, all rights reserved"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def words_of(text: str) -> list[str]:
    """Tokenize a phrase or template using the same rules as for documents."""
    return [
        word
        for word in re.split(_WORD_SEPARATOR, text.encode().lower().decode())
        if word
    ]


def _build_vocabulary(templates: list[tuple[str, set[str]]]) -> set[str]:
    return {word for _, words in templates for word in words}


def _in_vocabulary(word: Column, vocabulary: Iterable[str]) -> Column:
    return word.isin(sorted(vocabulary))


def _create_broadcast_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Build a broadcast DataFrame from a JSON literal. Intended for rows derived from the size-limited catalogue."""
    struct = StructType.fromDDL(schema)
    literal = json.dumps([dict(zip(struct.names, row, strict=True)) for row in rows])
    return broadcast(
        spark.range(1, numPartitions=1).select(
            inline(from_json(lit(literal), ArrayType(struct)))
        )
    )


def _find_phrase_positions(words: Column, phrase: str, label: str) -> Column:
    """Return an array with the starting word index and label of each occurrence of ``phrase``."""
    phrase_words = words_of(phrase)
    first_word = phrase_words[0]

    def match_at(word: Column, index: Column) -> Column:
        is_match = (word == first_word) & (
            F.slice(words, index + 1, len(phrase_words)) == lit(phrase_words)
        )
        return when(
            is_match,
            F.struct(index.cast("long").alias("word"), lit(label).alias("label")),
        )

    return array_compact(
        transform(
            when(array_contains(words, first_word), words).otherwise(array()), match_at
        )
    )


def _summarize_documents(
    docs: DataFrame, phrases: Mapping[str, str], vocabulary: set[str]
) -> DataFrame:
    """Compute word counts, phrase positions and each block's in-vocabulary words in a single pass over the text."""
    lowered = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    blocks = split(lowered, _BLOCK_SEPARATOR)
    blocks = transform(
        blocks, lambda block: array_remove(split(block, _WORD_SEPARATOR), "")
    )
    positions = (
        _find_phrase_positions(col("words"), phrase, label)
        for phrase, label in phrases.items()
    )

    def filter_to_vocabulary(block: Column) -> Column:
        return array_distinct(
            F.filter(block, lambda word: _in_vocabulary(word, vocabulary))
        )

    return (
        docs.select("doc_id", blocks.alias("blocks"))
        .withColumn("words", flatten("blocks"))
        .select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            size("words").cast("long").alias("n_words"),
            sort_array(
                concat(
                    array().cast("array<struct<word: long, label: string>>"), *positions
                )
            ).alias("places"),
            transform("blocks", filter_to_vocabulary).alias("blocks"),
        )
    )


def _match_blocks_to_templates(
    blocks: DataFrame, templates: list[tuple[str, set[str]]], threshold: float
) -> DataFrame:
    """Match each block (``row``, ``block``, ``words``) to the templates whose containment is at least ``threshold``."""
    spark = blocks.sparkSession
    frequency = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    vocabulary = sorted(
        _build_vocabulary(templates), key=lambda word: (frequency.get(word, 0), word)
    )
    rank_by_word = {word: rank for rank, word in enumerate(vocabulary)}

    # Prefix filter: a matching block must contain at least one of the template's rarest words (its prefix).
    template_rows, prefixes = [], []
    for template_id, (label, words) in enumerate(templates):
        ranks = sorted(map(rank_by_word.get, words))
        required = math.ceil(Fraction(str(threshold)) * len(ranks))
        template_rows.append((template_id, label, ranks))
        prefixes += [
            (ranks[pos], template_id, required, len(ranks) - pos)
            for pos in range(len(ranks) - required + 1)
        ]
    min_overlap = min((required for _, _, required, _ in prefixes), default=1)
    prefix_words = {vocabulary[rank] for rank, *_ in prefixes}

    ranked_blocks = (
        blocks.filter(
            (size("words") >= min_overlap)
            & exists("words", lambda word: _in_vocabulary(word, prefix_words))
        )
        .select("row", "block", explode("words").alias("word"))
        .join(
            _create_broadcast_table(
                spark, rank_by_word.items(), "word string, rank int"
            ),
            "word",
        )
        .groupBy("row", "block")
        .agg(sort_array(collect_list("rank")).alias("ranks"))
    )
    return (
        ranked_blocks.selectExpr(
            "*",
            f"posexplode(slice(ranks, 1, size(ranks) - {min_overlap} + 1)) AS (place, rank)",
        )
        .join(
            _create_broadcast_table(
                spark, prefixes, "rank int, template int, needed int, remaining int"
            ),
            "rank",
        )
        .filter(
            "size(ranks) >= needed AND least(size(ranks) - place, remaining) >= needed"
        )
        .join(
            _create_broadcast_table(
                spark, template_rows, "template int, label string, wanted array<int>"
            ),
            "template",
        )
        .withColumn("shared", array_intersect("ranks", "wanted"))
        # Deduplicate pairs by keeping only the row joined on their rarest shared word.
        .filter("size(shared) >= needed AND rank = array_min(shared)")
        .selectExpr(
            "row",
            "block",
            "template",
            "label",
            "size(shared) / size(wanted) AS containment",
        )
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = CONTAINMENT_THRESHOLD,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Scan each document's full ``text`` and return ``doc_id``, ``n_words``, ``places`` and ``notices``.

    ``places`` lists phrase matches, each with a zero-based ``word`` index and a ``label``. ``notices`` lists template
    matches, each with a ``block`` index, a ``template`` index, its ``label`` and the ``containment``: the fraction of
    the template's distinct words found in the block, which is at least ``threshold``.
    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lower-cased.

    Returns one row per input row, even for null or duplicate ids. Null text is treated as empty, and other columns
    are ignored.
    """
    word_sets = [(label, set(words_of(text))) for label, text in templates]
    if (
        not 0 < threshold <= 1
        or not all(words for _, words in word_sets)
        or not all(map(words_of, phrases))
    ):
        raise ValueError(
            "the threshold must be above 0 and at most 1, and templates and phrases need words"
        )
    if sum(len(words) for _, words in word_sets) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_WORDS} template words at a time"
        )

    summaries = stage(_summarize_documents(docs, phrases, _build_vocabulary(word_sets)))
    blocks = summaries.select("row", posexplode("blocks").alias("block", "words"))
    notice = F.struct("block", "template", "label", "containment")
    matches = (
        _match_blocks_to_templates(blocks, word_sets, threshold)
        .groupBy("row")
        .agg(collect_list(notice).alias("notices"))
    )
    notices = sort_array(coalesce("notices", array())).alias("notices")
    return summaries.join(matches, "row", "left").select(
        "doc_id", "n_words", "places", notices
    )
