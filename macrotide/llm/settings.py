"""Inputs and production settings shared by the predefined queries and the pipeline."""

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.llm.mixing import Margin

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1

# Embeddings whose id is a multiple of this value are used as search queries.
QUERY_EVERY = 50

# Fraction of all corpus tokens to include in the mixture.
MIXTURE_SHARE = 0.7


@dataclass(frozen=True)
class LabelSplit:
    """A target column of ``labels`` and the document fold held out from training."""

    column: str
    folds: int
    held_out_fold: int

    def held_out(self) -> Column:
        """Flag the held-out fold using the CRC-32 of ``doc_id`` as a string. False for null ids."""
        fold = F.crc32(F.col("doc_id").cast("string")) % self.folds
        return fold.eqNullSafe(self.held_out_fold)

    def training_labels(self, spark: SparkSession, input_dir: str) -> DataFrame:
        """Return ``doc_id`` and ``label`` for the labelled rows outside the held-out fold."""
        labels = read_corpus_table(spark, input_dir, "labels").filter(~self.held_out())
        return labels.select("doc_id", F.col(self.column).alias("label"))


QUALITY = LabelSplit("quality", folds=4, held_out_fold=2)
TOXICITY = LabelSplit("toxic", folds=3, held_out_fold=1)


def build_mixture_margins(topic: Column) -> list[Margin]:
    """Build target margins that rebalance sources strongly, and languages and topics mildly."""
    return [
        Margin("topic", topic, exponent=0.8),
        Margin("lang", F.col("lang"), exponent=0.8),
        Margin("source", F.col("source"), exponent=0.5),
    ]


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` under ``input_dir``."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in ``tokenizer_dir``, which defaults to ``TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise LookupError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)
