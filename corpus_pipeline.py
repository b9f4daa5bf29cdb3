"""A five-stage pipeline from raw documents to packed training tokens.

Each stage takes the session, the previous stage's output and the data directory. Its result is
written as Parquet to the shared directory and read back, so losing an executor recomputes at most
part of one stage. Only ``doc_id`` and ``text`` are required. Every stage handles texts of any
length without truncation and returns no rows for empty input; all but the last pass extra columns
through, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, zeroifnull

from gridload.llm.decontamination import drop_contaminated
from gridload.llm.jaccard.join import drop_near_duplicates
from gridload.llm.jaccard.sets import Similarity
from gridload.llm.jobs import load_table
from gridload.llm.markov import train_randomness_model
from gridload.llm.packing import pack_chunks, tokenize_into_chunks
from gridload.llm.repetition import drop_repetitive
from gridload.llm.secret_samples import generate_labelled_samples
from gridload.llm.secret_scan import SecretScanner, redact_secrets
from gridload.llm.tokenizer import Vocabulary
from gridload.scratch import resolve_output_dir

NEAR_DUPLICATES = Similarity(words=5, percent=80)
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive.

    Null and empty texts count as too short. Rows are evaluated independently, so duplicate rows
    get the same result.
    """
    return drop_repetitive(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Duplicate rows are reduced to one. Rows with a null id or no words are never compared and are
    always kept.
    """
    return drop_near_duplicates(docs, NEAR_DUPLICATES)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the data directory's benchmark table.

    Null and empty texts are kept. Rows sharing an id are kept or dropped together, as are all rows
    with a null id.
    """
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and adjust ``n_chars``, if present, by the length change.

    All rows are kept, including duplicates. Null and empty texts are left unchanged, as is an
    ``n_chars`` column that is not an int or bigint.
    """
    scanner = SecretScanner(train_randomness_model(generate_labelled_samples(docs)))
    if dict(docs.dtypes).get("n_chars") not in ("int", "bigint"):
        return redact_secrets(docs, scanner)
    length = zeroifnull(F.length("text"))
    redacted = redact_secrets(
        docs.withColumn("n_chars", col("n_chars") - length), scanner
    )
    return redacted.withColumn("n_chars", col("n_chars") + length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, checksum, sequence and offset.

    A null or empty text yields only the end token. Duplicate rows and rows with a null id are all
    packed.
    """
    chunks = tokenize_into_chunks(
        docs, Vocabulary.read(TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory and return the final result."""
    output_dir = resolve_output_dir(spark, None)
    docs = load_table(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
