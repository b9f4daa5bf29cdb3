"""Jobs that apply the corpus operators to the tables in a data folder.

The folder holds whichever of these a job needs: ``documents.parquet`` (``doc_id``, ``text``),
``benchmark.parquet`` (``item_id``, ``text``) and ``conversations.parquet`` (``conv_id``, ``turn``,
``role``, ``text``). Tokenizer paths may be relative to ``TOKENIZER_DIR``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from gridload.llm import (
    chat,
    decontamination,
    fixity,
    licenses,
    packing,
    repetition,
    sharding,
)
from gridload.llm.jaccard.join import cluster_near_duplicates
from gridload.llm.jaccard.sets import Similarity
from gridload.llm.language import (
    NgramFeatures,
    model_from_table,
    model_to_table,
    train_language_model,
    identify_languages_with_margin,
)
from gridload.llm.markov import train_randomness_model
from gridload.llm.periodic import MIN_RUN_WORDS, find_runs, summarise_runs
from gridload.llm.replicas import list_files, read_files
from gridload.llm.rows import select_id_and_text
from gridload.llm.secret_samples import generate_labelled_samples
from gridload.llm.secret_scan import KNOWN_KINDS, SecretScanner, find_secrets
from gridload.llm.token_counts import count_tokens
from gridload.llm.tokenizer import Vocabulary
from gridload.llm.trie import build_trie, with_end_digests
from gridload.scratch import checkpoint
from gridload.sources.folders import Folder
from gridload.sources.store import Table

# Per-record storage overhead for the id and length fields.
_RECORD_HEADER_BYTES = 16


def load_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def archive_audit(
    spark: SparkSession, data_dir: str, *, replicas: Sequence[str] = ()
) -> DataFrame:
    """Find corrupt records in web archive replicas, each stored in a subfolder of ``data_dir``.

    Files without a WARC, WET or WAT file name are reported as ``not_an_archive``.
    """
    replicas = replicas or Folder(spark, data_dir).names()
    files = list_files(
        spark, {replica: f"{data_dir}/{replica}" for replica in replicas}
    )
    trees = fixity.build_trees(read_files(files.filter("is_archive")))
    non_archives = files.filter("NOT is_archive").select(
        "replica", "file_name", lit("not_an_archive").alias("fault")
    )
    return fixity.audit_replicas(trees, replicas).unionByName(
        non_archives, allowMissingColumns=True
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = "piece_bpe_32k.model",
    limit: int = 4096,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the context limit."""
    counts = count_tokens(load_table(spark, data_dir), Vocabulary.read(tokenizer))
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and whether it passes the quality filter."""
    return repetition.measure_repetition(load_table(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str, *, percent: int = 80) -> DataFrame:
    """List the licenses declared in each document."""
    return licenses.scan_licenses(load_table(spark, data_dir), percent=percent)


def chat_examples(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = "byte_bpe_50k.json",
    example_bytes: int = 0,
) -> DataFrame:
    """Tokenize each conversation, with a loss mask over the assistant's messages.

    By default, each conversation is one example. If ``example_bytes`` is set, longer ones are split
    into examples of about that size, each numbered by ``part`` and starting with a user turn.
    """
    turns = load_table(spark, data_dir, "conversations")
    vocabulary = Vocabulary.read(tokenizer)
    if example_bytes:
        return chat.format_chats(
            turns, vocabulary, part_bytes=example_bytes, cut_before="user"
        )
    return chat.merge_chat_parts(chat.format_chats(turns, vocabulary))


def chat_digests(
    spark: SparkSession, data_dir: str, *, tokenizer: str = "byte_bpe_50k.json"
) -> DataFrame:
    """Hash each conversation after formatting and decoding, to verify a lossless round trip."""
    turns = load_table(spark, data_dir, "conversations")
    vocabulary = Vocabulary.read(tokenizer)
    return chat.compute_chat_digests(
        chat.decode_chats(chat.format_chats(turns, vocabulary), vocabulary)
    )


def packing_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = "word_bpe_49k.json",
    end_id: int = 2,
    capacity: int = 4096,
) -> DataFrame:
    """Pack every document's tokens into training sequences, with a checksum for each chunk."""
    docs = load_table(spark, data_dir)
    vocabulary = Vocabulary.read(tokenizer)
    chunks = packing.tokenize_into_chunks(docs, vocabulary, end_id, capacity).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_chunks(chunks, capacity)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate each document's secrets without exposing their values.

    ``spans`` lists every secret as kind:start:end. ``base_sha256`` is the digest of that list for
    known kinds only, so it does not depend on the trained model. The span of an assignment includes
    the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(spans, ",")

    docs = load_table(spark, data_dir)
    scanner = SecretScanner(
        train_randomness_model(generate_labelled_samples(docs)), with_names=True
    )
    return find_secrets(docs, scanner).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in KNOWN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*KNOWN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_leaks(
    spark: SparkSession, data_dir: str, *, similarity: float = 0.8
) -> DataFrame:
    """List the documents that contain a benchmark item, with the item and its position."""
    docs = load_table(spark, data_dir)
    items = load_table(spark, data_dir, "benchmark")
    return decontamination.find_leaks(
        docs, items, decontamination.LeakRules(similarity=similarity)
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, *, shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot, plus the shard it would get if one shard were added.

    ``law`` records that the shard assignment depends only on the key.
    """
    records = select_id_and_text(load_table(spark, data_dir)).select(
        "doc_id",
        (octet_length("text").cast("long") + _RECORD_HEADER_BYTES).alias("size"),
        crc32("text").alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard, grown_shard = (
        sharding.shard_for_key(col("doc_id"), [1.0] * n) for n in (shards, shards + 1)
    )
    sharded = checkpoint(
        records.withColumns({"shard": shard, "grown_shard": grown_shard})
    )
    return sharding.assign_slots(sharded).select(
        *records.columns, "shard", "slot", "grown_shard"
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, *, words: int = 3, percent: int = 90
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their word n-grams."""
    return cluster_near_duplicates(
        load_table(spark, data_dir), Similarity(words, percent)
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every distinct conversation prefix, with the savings from sharing it."""
    return with_end_digests(build_trie(load_table(spark, data_dir, "conversations")))


def document_languages(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = 3,
    test_fold: int = 1,
    bits: int = 17,
) -> DataFrame:
    """Train a language classifier on the ``lang`` column and predict every document's language.

    Each document is assigned to one of ``folds`` by the CRC-32 of its id. Those in ``test_fold``
    are excluded from training and marked ``held_out``, so they can be used to evaluate the model.
    """
    fold = crc32(col("doc_id").cast("string")) % folds
    docs = load_table(spark, data_dir)
    held_out = fold.eqNullSafe(test_fold)
    model = train_language_model(docs.filter(~held_out), NgramFeatures(bits=bits))
    predictions = identify_languages_with_margin(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def language_model(spark: SparkSession, data_dir: str, *, bits: int = 17) -> DataFrame:
    """Train on all documents' ``lang`` labels and return a model table for ``label_languages``."""
    model = train_language_model(load_table(spark, data_dir), NgramFeatures(bits=bits))
    return model_to_table(spark, model)


def label_languages(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Predict the language of unlabelled documents using a saved ``language_model`` table.

    The table is read from ``model_dir``, which defaults to the data folder.
    """
    model = model_from_table(
        Table(spark, f"{model_dir or data_dir}/language_model").read()
    )
    return identify_languages_with_margin(load_table(spark, data_dir), model)


def periodic_runs(
    spark: SparkSession, data_dir: str, *, min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Find the periodic runs in each document and return its text with the repeats removed."""
    return find_runs(load_table(spark, data_dir), min_words)


def periodic_run_digests(
    spark: SparkSession, data_dir: str, *, min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Report each document's longest periodic run, with digests in place of its runs and text."""
    return summarise_runs(periodic_runs(spark, data_dir, min_words=min_words))
