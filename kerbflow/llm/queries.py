"""Queries that run each operator on a dataset folder's full corpus with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.llm.bottom_k import SimilarityConfig
from kerbflow.llm.corpus import documents, in_fold, read_toxicity_labels
from kerbflow.llm.exact_dedup import find_exact_duplicates
from kerbflow.llm.language_id import fit_dictionaries, identify_languages
from kerbflow.llm.lm_scoring import DeletedInterpolation
from kerbflow.llm.mixing import MixtureConfig, plan_mix
from kerbflow.llm.near_dedup import find_near_duplicates
from kerbflow.llm.token_files import read_token_files, write_token_files
from kerbflow.llm.tokens import Vocabulary
from kerbflow.llm.toxicity import fit_toxicity, score_toxicity
from kerbflow.workspace import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
PACKING_END_ID = 2
TOKEN_FILE_END_ID = 1
TRAINING_MIXTURE = MixtureConfig(weights=(5, 2, 1), volume=1.0, max_copies=3)


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at 85% similarity and whether it is kept."""
    return find_near_duplicates(
        documents(spark, data_dir), SimilarityConfig(percent=85)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels for evaluation."""
    docs = documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = fit_toxicity(docs, read_toxicity_labels(spark, data_dir).filter(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents for evaluation.

    ``lang_accepted`` is the predicted language, or ``und`` when confidence is low.
    """
    docs = documents(spark, data_dir)
    held_out = in_fold(1, 3)
    return identify_languages(docs, fit_dictionaries(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("closest").alias("lang_pred"),
        "score",
        F.col("language").alias("lang_accepted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the training mixture and its source's target."""
    return plan_mix(documents(spark, data_dir), TRAINING_MIXTURE).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a bigram model fit on 6/7 of the corpus."""
    held_out = in_fold(2, 7)
    scored = DeletedInterpolation(documents(spark, data_dir), trains=~held_out).scores()
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether it is kept."""
    grouped = find_exact_duplicates(documents(spark, data_dir))
    return grouped.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def token_file_index(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    folder = folder or new_scratch_path(spark, "token-files")
    vocabulary = Vocabulary.load(TOKENIZER_FILE, TOKEN_FILE_END_ID)
    write_token_files(documents(spark, data_dir), vocabulary, folder)
    return _with_checksum(read_token_files(spark, folder))


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
