"""Access to the corpus tables, stored at ``<folder>/<name>.parquet``, and the tokenizer files.

``documents``   doc_id, text, lang, source, n_chars
``labels``      doc_id, quality, toxic: 0 or 1, for a subset of the documents
``embeddings``  vec_id, embedding
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from calibrant.sources.tables import spread

TOKENIZER_SETTING = "TOKENIZER_DIR"
WORD_BPE_FILE = "word_bpe_49k.json"
PIECES_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from a single Parquet file or a directory of files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table with enough partitions to use every core."""
    return spread(read_corpus_table(spark, folder, "documents"), "doc_id")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = tokenizer_dir or os.environ.get(TOKENIZER_SETTING)
    if not folder:
        raise ValueError(
            f"Pass the folder that holds {name}, or set {TOKENIZER_SETTING}."
        )
    return Path(folder, name)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a document belongs to ``fold``, using a CRC32 of its id so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold
