"""Training data pipeline: toxicity filtering, near-deduplication, decontamination, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output, and the corpus directory containing
``documents``, ``labels`` and ``benchmark``. All stages but the last preserve their input columns,
regardless of name. Every stage processes the full text, treats null text as an empty string, and
returns an empty DataFrame for empty input. Settings are defined in ``tallyhouse.llm.recipe``.

    spark-submit corpus_pipeline.py /data/corpus /data/tokens --work /data/stages
"""

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import recipe
from tallyhouse.llm.decontamination import remove_contaminated
from tallyhouse.llm.mixing import mix, repeating_weights
from tallyhouse.llm.simhash import remove_near_duplicates
from tallyhouse.llm.stage_outputs import StageOutputs
from tallyhouse.llm.tables import is_held_out, read_table
from tallyhouse.llm.token_store import TokenStore, require_no_store, write_token_store
from tallyhouse.llm.toxicity import fit_toxicity_model, remove_toxic
from tallyhouse.session import create_session
from tallyhouse.storage.folder import Folder
from tallyhouse.storage.scratch import create_scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled corpus and drop the rows it flags, based on text alone."""
    train_labels = read_table(spark, sf_dir, "labels").where(~is_held_out())
    model = fit_toxicity_model(read_table(spark, sf_dir, "documents"), train_labels)
    return remove_toxic(docs, model, recipe.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID (nulls last) in each group."""
    return remove_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a passage from the ``benchmark`` table, based on text alone."""
    return remove_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), recipe.BENCHMARK_WINDOW
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share. Repeated rows keep their IDs."""
    return mix(
        docs,
        repeating_weights(recipe.SOURCE_WEIGHTS),
        recipe.MIX_SHARE,
        recipe.MAX_EPOCHS,
    )


def encode_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Tokenize all rows into a token store (duplicates included, null IDs last) and return the stored documents.

    The result has ``doc_id``, ``start``, ``n_tokens``, ``ids`` and ``ids_crc32``. If ``store`` is not set,
    the store is written to a scratch directory that lasts only as long as the application.
    """
    location = store or create_scratch_folder(spark, "tokens").location
    token_store = write_token_store(
        docs, location, recipe.get_tokenizer_path(), recipe.END_ID
    )
    return token_store.documents().withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(
    spark: SparkSession, sf_dir: str, store: str | None = None, work: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``; ``store`` is the output directory of the final stage.

    Intermediate outputs are checkpointed as Parquet in the shared directory and read by the next stage.
    If ``work`` is set, checkpoints are persisted there, and a rerun with the same tables and
    settings skips completed stages.
    """
    if store:
        require_no_store(spark, store)
    outputs = (
        StageOutputs.lasting(spark, work, _get_run_inputs(spark, sf_dir))
        if work
        else StageOutputs.temporary(spark)
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = outputs.once(name, partial(stage, spark, docs, sf_dir))
    _, last_stage = STAGES[-1]
    return last_stage(spark, docs, sf_dir, store)


def _get_run_inputs(spark: SparkSession, sf_dir: str) -> dict[str, object]:
    corpus = Folder(spark, sf_dir)
    table_fingerprints = [
        corpus.stamp(f"{name}.parquet") for name in ("documents", "labels", "benchmark")
    ]
    return {
        "tables": table_fingerprints,
        "stages": [name for name, _ in STAGES],
        "settings": recipe.get_selection_settings(),
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, logging each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and mix a corpus, and write its token ids."
    )
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("store", help="the folder for the token store")
    parser.add_argument(
        "--work",
        help="keep each stage's rows here, so that a stopped run can be resumed",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)

    spark = create_session()
    run(spark, args.corpus, args.store, args.work)
    print(f"{TokenStore(spark, args.store).n_tokens} tokens in {args.store}")


if __name__ == "__main__":
    main()
