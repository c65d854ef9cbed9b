"""License detection by diagonal voting, using only DataFrame operations.

Each document's word n-grams are joined to the template n-grams by hash. Every hit votes for a diagonal:
its document position minus its template position. All hits of a verbatim copy fall on one diagonal,
and each inserted or deleted word shifts the later hits to an adjacent one. Nearby diagonals are
therefore merged into bands, and the span each band covers is verified against the template.
Only hits are shuffled, and they are grouped by document, so a common notice does not create a hot key.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import attach, literal_table
from tallyhouse.llm.license_templates import KNOWN_LICENSES, Template
from tallyhouse.llm.text import ALPHANUMERIC_WORD, extract_lowercase_words

# Templates are broadcast, so their total word count is capped.
MAX_TEMPLATE_WORDS = 200_000
# Maximum gap between merged diagonals, i.e. the number of consecutive words that may be inserted or deleted.
MAX_DRIFT = 4

# For word-level edit distance, each distinct template word is encoded as one character, starting at this code point.
_FIRST_SYMBOL, _OTHER_WORD = 0x10000, "?"
_GRAM_SCHEMA = (
    "template int, template_place int, gram array<string>, symbols string, drift int"
)
_WORDING_SCHEMA = "template int, label string, wording string, max_edits int"
_SPAN_TYPE = (
    "struct<start: long, end: long, template: int, label: string, similarity: double>"
)
_DOC_TEMPLATE_KEYS = ["doc_id", "text_hash", "template"]


def with_license_spans(
    docs: DataFrame, templates: Sequence[Template] = KNOWN_LICENSES, k: int = 3
) -> DataFrame:
    """Add ``license_spans``: all spans of ``text`` that match a template, sorted by start, end and template.

    Words are sequences of letters, digits and non-ASCII characters, with only A-Z lowercased. Each span has
    a half-open word range (``start``, ``end``), the ``template`` index, its ``label``, and the ``similarity``:
    1 - (word-level edit distance / template length). Words outside any shared n-gram of length ``k`` count
    as mismatches. A template shorter than ``k`` words is treated as a single n-gram.
    All occurrences of an exact-match template are found, including overlapping ones.

    Null and empty texts have no spans, and long texts are not truncated. Every row is preserved and gets
    the spans of its own text, even if the row is a duplicate or its ``doc_id`` is non-unique or null. Empty
    input produces empty output. An existing ``license_spans`` column is replaced.
    """
    ngrams, templates_df, widths = _index(docs.sparkSession, templates, k)
    spans = _verify_bands(
        _merge_diagonals(_find_ngram_hits(docs, F.broadcast(ngrams), widths)),
        F.broadcast(templates_df),
    )
    span = F.struct("start", "end", "template", "label", "similarity").cast(_SPAN_TYPE)
    spans_by_doc = spans.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set(span)).alias("license_spans")
    )
    scanned = attach(
        docs, spans_by_doc, doc_id=F.col("doc_id"), text_hash=F.xxhash64("text")
    )
    return scanned.withColumn(
        "license_spans",
        F.coalesce("license_spans", F.array().cast(f"array<{_SPAN_TYPE}>")),
    )


def _index(
    spark: SparkSession, templates: Sequence[Template], k: int
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Return the template n-gram table, the encoded template table and the distinct n-gram lengths."""
    all_words = [
        re.findall(ALPHANUMERIC_WORD, template.text.encode().lower().decode())
        for template in templates
    ]
    if (
        k < 1
        or not all(all_words)
        or not 0 < sum(map(len, all_words)) <= MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"k must be positive, and the templates must each have words, {MAX_TEMPLATE_WORDS} at most"
        )
    ngram_rows, template_rows = [], []
    for template_id, (template, words) in enumerate(zip(templates, all_words)):
        word_to_symbol = {
            word: chr(_FIRST_SYMBOL + pos) for pos, word in enumerate(words)
        }
        encoded = "".join(map(word_to_symbol.get, words))
        max_edits = math.floor(round(len(words) * (1 - template.min_similarity), 9))
        template_rows.append((template_id, template.label, encoded, max_edits))
        for pos in range(max(1, len(words) - k + 1)):
            ngram_slice = slice(pos, pos + k)
            ngram_rows.append(
                (
                    template_id,
                    pos,
                    words[ngram_slice],
                    encoded[ngram_slice],
                    min(max_edits, MAX_DRIFT),
                )
            )
    widths = sorted({min(k, len(words)) for words in all_words})
    return (
        literal_table(spark, ngram_rows, _GRAM_SCHEMA),
        literal_table(spark, template_rows, _WORDING_SCHEMA),
        widths,
    )


def _find_ngram_hits(
    docs: DataFrame, template_ngrams: DataFrame, widths: list[int]
) -> DataFrame:
    """Return one row per pair of document position (``place``) and template position with the same n-gram."""
    all_words = extract_lowercase_words(F.col("text"), ALPHANUMERIC_WORD)
    tokenized = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), all_words.alias("words")
    )
    shifted = [
        F.slice("words", shift + 1, F.size("words")).alias(f"word{shift}")
        for shift in range(widths[-1])
    ]
    ngrams = tokenized.select(
        "doc_id",
        "text_hash",
        F.posexplode_outer(F.arrays_zip(*shifted)).alias("place", "run"),
    )
    words = [F.col("run")[f"word{shift}"] for shift in range(widths[-1])]
    hashed = ngrams.withColumn(
        "hash",
        F.explode_outer(F.array(*(F.xxhash64(*words[:width]) for width in widths))),
    )

    # xxhash64 ignores nulls, so null padding does not change the hash of a short n-gram.
    ngram_hash = F.xxhash64(*(F.get("gram", shift) for shift in range(widths[-1])))
    joined = hashed.join(template_ngrams.withColumn("hash", ngram_hash), "hash")
    return joined.where(F.slice(F.array(*words), 1, F.size("gram")) == F.col("gram"))


def _merge_diagonals(hits: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands and collect each band's ``hits`` in document order."""
    # Repartition by document so that the vote, band and span aggregations share a single shuffle.
    votes = (
        hits.selectExpr(
            *_DOC_TEMPLATE_KEYS,
            "drift",
            "place - template_place AS diagonal",
            "place",
            "symbols",
        )
        .repartition("doc_id", "text_hash")
        .groupBy(*_DOC_TEMPLATE_KEYS, "drift", "diagonal")
        .agg(F.collect_set(F.struct("place", "symbols")).alias("hits"))
    )
    window = Window.partitionBy(_DOC_TEMPLATE_KEYS).orderBy("diagonal")
    return (
        votes.withColumn(
            "is_apart",
            F.col("diagonal") - F.lag("diagonal").over(window) > F.col("drift"),
        )
        .withColumn("band", F.count_if("is_apart").over(window))
        .groupBy(*_DOC_TEMPLATE_KEYS, "band")
        .agg(F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits"))
    )


def _verify_bands(bands: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Keep bands within their template's maximum edit distance, adding ``start``, ``end`` and ``similarity``."""

    def pad_to_next_hit(hit: Column, index: Column) -> Column:
        gap = F.get("hits", index + 1)["place"] - hit["place"]
        return F.rpad(
            hit["symbols"],
            F.coalesce(gap, F.length(hit["symbols"])),
            F.lit(_OTHER_WORD),
        )

    first_hit = F.element_at("hits", 1)
    last_hit = F.element_at("hits", -1)
    has_enough_hits = F.size("hits") * F.length(first_hit["symbols"]) >= F.length(
        "wording"
    ) - F.col("max_edits")
    edit_distance = F.levenshtein(
        F.array_join(F.transform("hits", pad_to_next_hit), ""), "wording"
    )
    scored = bands.join(templates_df, "template").withColumn(
        "edits", F.when(has_enough_hits, edit_distance)
    )
    return scored.where("edits <= max_edits").withColumns(
        {
            "start": first_hit["place"],
            "end": last_hit["place"] + F.length(last_hit["symbols"]),
            "similarity": 1 - F.col("edits") / F.length("wording"),
        }
    )
