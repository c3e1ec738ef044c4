"""Convert a raw corpus to packed training sequences using five ``kerbflow.llm`` stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the dataset directory. All but the last return rows of ``docs`` unchanged, including
any extra columns. Empty input produces empty output, and long texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.llm.bottom_k import SimilarityConfig
from kerbflow.llm.corpus import documents, read_toxicity_labels
from kerbflow.llm.exact_dedup import drop_exact_duplicates
from kerbflow.llm.mixing import mix_sources
from kerbflow.llm.near_dedup import drop_near_duplicates
from kerbflow.llm.packing import pack_documents
from kerbflow.llm.queries import PACKING_END_ID, TOKENIZER_FILE, TRAINING_MIXTURE
from kerbflow.llm.tokens import Vocabulary
from kerbflow.llm.toxicity import drop_toxic, fit_toxicity
from kerbflow.workspace import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the dataset's labels. Keep texts with no words."""
    model = fit_toxicity(documents(spark, sf_dir), read_toxicity_labels(spark, sf_dir))
    return drop_toxic(docs, model)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates at 80% similarity, keeping the smallest ID in each cluster.

    Rows with no words or a null ID are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(percent=80, shingle_words=5))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, dropping texts with no words.

    Each row appears at most three times and keeps its original ID.
    """
    return mix_sources(docs, TRAINING_MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates and null texts, into sequences of 4096 token IDs."""
    return pack_documents(docs, Vocabulary.load(TOKENIZER_FILE, PACKING_END_ID))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on a dataset's documents and return the packed segments.

    Each stage's result is written as Parquet under ``output_dir`` (by default, a new path in the
    shared scratch directory) and read back as input to the next stage.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus-pipeline")
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
