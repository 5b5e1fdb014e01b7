"""Corpus queries with production settings over the ``documents``, ``labels`` and ``conversations`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from segmill.llm.bpe import Vocabulary, encode_documents
from segmill.llm.chat import format_conversations
from segmill.llm.exact_dedup import find_exact_duplicates
from segmill.llm.importance import resample
from segmill.llm.licenses import train_license_classifier
from segmill.llm.packing import pack_documents
from segmill.llm.rules import apply_rules
from segmill.llm.sharding import assign_shards
from segmill.llm.simhash import find_near_duplicates
from segmill.llm.tokens import load_huggingface_encoder, resolve_tokenizer_path
from segmill.sources.tables import read_table_with_inferred_schema

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SHARDS = 8
END_ID = 1


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate component."""
    components = find_near_duplicates(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return components.selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )


def repaired_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation formatted as ChatML, with the repairs applied to its role order."""
    return format_conversations(
        read_table_with_inferred_schema(spark, data_dir, "conversations")
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to those labelled good, and whether it is sampled."""
    return resample(
        _read_documents(spark, data_dir),
        read_table_with_inferred_schema(spark, data_dir, "labels"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of eight shards of nearly equal byte size."""
    return assign_shards(
        _read_documents(spark, data_dir).select("doc_id", "text"), SHARDS
    ).selectExpr(
        "record.doc_id",
        "size",
        "crc32(coalesce(record.text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.read(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return encode_documents(
        _read_documents(spark, data_dir), vocabulary, round_trip=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the cutoffs calibrated for its language."""
    results = apply_rules(
        _read_documents(spark, data_dir),
        read_table_with_inferred_schema(spark, data_dir, "labels"),
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "stratum", "failed_rules"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license families and the paragraphs where they were detected."""
    docs = _read_documents(spark, data_dir)
    return train_license_classifier(docs).scan(docs)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in training sequences of up to 2,048 tokens."""
    return training_pieces(_read_documents(spark, data_dir)).drop("ids")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(_read_documents(spark, data_dir)).drop("text_hash")


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` with the production tokenizer and add a checksum of each piece's token ids."""
    pieces = pack_documents(
        docs,
        load_huggingface_encoder(resolve_tokenizer_path("byte_bpe_50k.json")),
        END_ID,
    )
    leading_columns = "doc_id", "start", "length"
    return pieces.select(
        *leading_columns,
        crc32("ids").alias("ids_crc32"),
        *pieces.drop(*leading_columns).columns
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_with_inferred_schema(spark, data_dir, "documents")
