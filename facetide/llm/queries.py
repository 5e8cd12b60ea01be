"""Queries that run the corpus operators with standard parameters on full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, crc32, lit, lower, lpad, sha2, size

from facetide.llm.context_mixing import score_texts, train_model
from facetide.llm.exact_dedup import find_duplicates
from facetide.llm.language import identify_languages, train_filters
from facetide.llm.mixing import Mixture, count_repetitions, cyclic_weights
from facetide.llm.multi_index import build_index
from facetide.llm.neighbours import nearest_neighbours
from facetide.llm.packing import tokenize_and_split, pack
from facetide.llm.simhash import find_near_duplicates
from facetide.llm.substring_dedup import remove_duplicate_substrings
from facetide.llm.tokens import default_tokenizer_path
from facetide.llm.unigrams import count_tokens, score_unigrams
from facetide.sources.dataset import table_path
from facetide.sources.tables import repartition_small_scan

SEQUENCE_TOKENS = 1_024
END_OF_DOCUMENT_ID = 2
SHINGLE_WORDS = 4
MAX_DIFFERING_BITS = 4
REPEAT_BYTES = 50
NEIGHBOURS = 20
QUERY_ID_STEP = 20
LANGUAGE_FOLDS = 4
SCORING_FOLDS = 7
HELD_OUT_FOLD = 2
STANDARD_MIXTURE = Mixture(cyclic_weights([1, 2, 3]), budget=1.0, max_epochs=3.0)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, repartitioning small tables to use idle cores."""
    path = table_path(data_dir, name)
    return repartition_small_scan(spark.read.parquet(path), path)


def held_out(num_folds: int) -> Column:
    """Flag documents in the fold that is excluded from training. Documents with a null id are never held out."""
    return (
        (crc32(col("doc_id").cast("string").cast("binary")) % num_folds)
        .eqNullSafe(HELD_OUT_FOLD)
        .alias("held_out")
    )


def packing_layout(docs: DataFrame) -> DataFrame:
    """Assign document pieces to positions in 1,024-token sequences, replacing their token ids with a checksum."""
    pieces = tokenize_and_split(
        docs, default_tokenizer_path(), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document piece with its training sequence id and offset."""
    return packing_layout(load_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained when deduplicating on whitespace-normalised text."""
    return find_duplicates(load_table(spark, data_dir, "documents")).drop("row_key")


EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY content)
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = load_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors),
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0),
        NEIGHBOURS,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings of earlier documents, and hash the remaining text."""
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_duplicate_substrings(
        spark.read.parquet(table_path(data_dir, "documents")), REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes with source weights cycling through 1, 2, 3 and a three-epoch cap."""
    repetitions = count_repetitions(
        load_table(spark, data_dir, "documents"), STANDARD_MIXTURE
    )
    sampled_words = col("size") * col("copies")
    return repetitions.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = load_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_filters(docs.filter(~held_out(LANGUAGE_FOLDS)))
    )
    return predictions.select("doc_id", held_out(LANGUAGE_FOLDS), "lang_pred", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component, linking pairs within Hamming distance 4."""
    groups = find_near_duplicates(
        load_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under word unigram and context-mixing models, with a 1/7 holdout."""
    docs = load_table(spark, data_dir, "documents")
    train_docs = docs.filter(~held_out(SCORING_FOLDS))
    scores = score_texts(docs, train_model(train_docs)).join(
        score_unigrams(docs, count_tokens(train_docs)), "row_key"
    )
    return scores.select(
        "doc_id",
        held_out(SCORING_FOLDS),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )
