"""Table loading and production settings shared by the corpus queries and the corpus pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tallymill.llm import mixing, packing
from tallymill.sources.tables import table_path

SHARDS = 16

# Weights at the start, middle and end of training. The schedules average 3, 1 and 2.
SCHEDULES = ((4, 3, 2), (0.5, 1, 1.5), (1.5, 2, 2.5))
VOLUME = 1.5
MAX_EPOCHS = 2

TOKENIZER_FILE = "byte_bpe_50k.json"
WINDOW = 2048
END_ID = 1
CHUNK_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``conversations`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def compute_curriculum_targets(source_sizes: DataFrame) -> DataFrame:
    """Compute each source's sampling targets under the production schedules."""
    schedules = mixing.assign_schedules_round_robin(source_sizes, SCHEDULES)
    return mixing.compute_source_targets(
        source_sizes, schedules, volume=VOLUME, max_epochs=MAX_EPOCHS
    )


def build_checksummed_chunks(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and chunk the documents, adding an ``ids_crc32`` checksum to each chunk.

    ``tokenizer_dir`` defaults to $TOKENIZER_DIR.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = packing.tokenize_and_chunk(documents, tokenizer_path, WINDOW, END_ID)
    return chunks.withColumn("ids_crc32", crc32("ids"))
