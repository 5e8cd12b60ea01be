"""Build packed training sequences from raw documents: language filtering, deduplication, source mixing and packing.

Each stage consumes the full output of the previous stage. All stages except the last preserve their input columns,
regardless of name, and every stage accepts an empty DataFrame. Texts are never truncated.
"""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from facetide.llm import queries
from facetide.llm.exact_dedup import drop_duplicates
from facetide.llm.frames import read_or_materialize
from facetide.llm.language import filter_identified, train_filters
from facetide.llm.mixing import mix
from facetide.llm.packing import assemble_sequences, tokenize_and_split, pack
from facetide.llm.simhash import drop_near_duplicates
from facetide.llm.tokens import default_tokenizer_path
from facetide.session import get_session
from facetide.sources.scratch import create_scratch_folder

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Minimum fraction of a text's n-grams that must match a single language. Typical prose scores above 0.9.
MIN_LANGUAGE_SCORE = 0.65


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the languages learned from the labelled documents.

    Texts that are null, empty or contain no letters are dropped. The filter depends only on the text, so nulls in
    other columns are ignored and duplicate rows get the same result. If no document is labelled, all are dropped.
    """
    return filter_identified(docs, train_filters(docs), MIN_LANGUAGE_SCORE)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace and keeping the smallest id.

    Null text is treated as empty, null ids sort last, and identical rows collapse to one.
    """
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash fingerprint and keep the document with the smallest id in each cluster.

    Null text is treated as empty, null ids sort last, and identical rows collapse to one.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count, preserving document ids.

    Null is treated as a separate source, null text has zero words, and duplicate rows are sampled equally often.
    """
    return mix(docs, queries.STANDARD_MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's chunks into sequences of 1,024 tokens. Repeated documents are packed once per occurrence.

    Null or empty text yields only the end-of-document token, and null ids are preserved.
    """
    return queries.packing_layout(docs)


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_copies),
    ("simhash_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data folder, materializing each stage's output as Parquet."""
    return run_stages(spark, sf_dir, STAGES)


def run_stages(
    spark: SparkSession,
    sf_dir: str,
    stages: Sequence[tuple[str, Stage]],
    work_dir: str | None = None,
) -> DataFrame:
    """Write each stage's output to ``work_dir/<number>-<name>``, or to a scratch folder, and return the final output.

    Writes are atomic and existing outputs are reused, so an interrupted run resumes after its last completed stage.
    Use a new ``work_dir`` when the documents or parameters change.
    """
    work_dir = work_dir or create_scratch_folder(spark, "pipeline")
    docs = queries.load_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(stages, 1):
        docs = read_or_materialize(
            spark, f"{work_dir}/{number}-{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def training_sequences(
    spark: SparkSession, sf_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Like ``run``, but return the assembled sequences of token ids instead of the packing layout."""
    mixed_df = run_stages(spark, sf_dir, STAGES[:-1], work_dir)
    capacity = queries.SEQUENCE_TOKENS
    chunks_df = tokenize_and_split(
        mixed_df, default_tokenizer_path(), capacity, queries.END_OF_DOCUMENT_ID
    )
    return assemble_sequences(pack(chunks_df, capacity))


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a folder for the sequences; if it exists, nothing is done"
    )
    parser.add_argument(
        "--work-dir",
        help="a folder that keeps each stage's result, from which a stopped run goes on",
    )
    args = parser.parse_args(argv)
    spark = get_session("corpus pipeline")
    build_sequences = partial(training_sequences, spark, args.data_dir, args.work_dir)
    print(
        f"{args.output} holds {read_or_materialize(spark, args.output, build_sequences).count()} sequences"
    )


if __name__ == "__main__":
    main()
