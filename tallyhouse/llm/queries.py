"""Named corpus reports. Each runs one operator with the recipe's settings over a full table in the input folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import recipe
from tallyhouse.llm.decontamination import with_benchmark_matches
from tallyhouse.llm.language import fit_language_model, with_language
from tallyhouse.llm.license_templates import BASE_PHRASES, KNOWN_LICENSES
from tallyhouse.llm.licenses import with_license_spans
from tallyhouse.llm.mixing import repeating_weights, with_copy_counts
from tallyhouse.llm.neighbours import build_index, find_nearest_neighbours
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.simhash import find_near_duplicate_groups
from tallyhouse.llm.tables import is_held_out, read_table
from tallyhouse.llm.text import ALPHANUMERIC_WORD, extract_lowercase_words
from tallyhouse.llm.token_store import write_token_store
from tallyhouse.llm.toxicity import fit_toxicity_model, toxicity
from tallyhouse.llm.url_filter import create_rule_table, with_url_verdicts
from tallyhouse.storage.scratch import create_scratch_folder


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, folder, "documents")
    scored = with_language(docs, fit_language_model(docs.where(~is_held_out())))
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the nearest neighbours of the recipe's query vectors among all embeddings."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.where(F.col("vec_id") % recipe.QUERY_EVERY == 0)
    return find_nearest_neighbours(build_index(vectors), queries, recipe.NEIGHBOURS)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a hash of the deduplicated text."""
    deduped = remove_repeats(
        read_table(spark, folder, "documents"), recipe.REPEAT_BYTES
    )
    return deduped.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each page is allowed or blocked, and which rule matched the page or one of its aliases."""
    verdicts = with_url_verdicts(
        read_table(spark, folder, "pages"), create_rule_table(spark, recipe.URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "alias_rule")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to the mix, with its source's size and target."""
    docs = read_table(spark, folder, "documents")
    copy_counts = with_copy_counts(
        docs,
        repeating_weights(recipe.SOURCE_WEIGHTS),
        recipe.MIX_SHARE,
        recipe.MAX_EPOCHS,
    )
    return copy_counts.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a hash of the matched item ids."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return with_benchmark_matches(docs, benchmark, recipe.BENCHMARK_WINDOW).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fitted on the training split's labels."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, folder, "labels").where(~is_held_out())
    )
    scored = docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        toxicity(F.col("text"), model).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= recipe.TOXICITY_THRESHOLD).cast("int")
    )


def token_export(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write all documents to a token store (in scratch space by default) and read back a per-document summary."""
    docs = read_table(spark, folder, "documents")
    location = store or create_scratch_folder(spark, "tokens").location
    token_store = write_token_store(
        docs, location, recipe.get_tokenizer_path(tokenizer_folder), recipe.END_ID
    )
    return token_store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's base phrase positions, license labels and highest match similarity."""

    def concat_labels(spans_col: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(F.col(spans_col)["label"])), ","
        )

    n_words = (
        F.size(extract_lowercase_words(F.col("text"), ALPHANUMERIC_WORD))
        .cast("long")
        .alias("n_words")
    )
    docs = read_table(spark, folder, "documents").select("doc_id", "text", n_words)
    base_templates = [KNOWN_LICENSES.index(phrase) for phrase in BASE_PHRASES]
    scanned = with_license_spans(docs, KNOWN_LICENSES)
    scanned = scanned.withColumn(
        "base",
        F.filter("license_spans", lambda span: span["template"].isin(base_templates)),
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        concat_labels("base").alias("base_labels"),
        concat_labels("license_spans").alias("labels"),
        F.coalesce(F.array_max("license_spans.similarity"), F.lit(0.0)).alias("score"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    docs = read_table(spark, folder, "documents")
    groups = find_near_duplicate_groups(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
