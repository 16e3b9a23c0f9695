"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the data directory. All
stages except the last preserve the input columns.

    spark-submit corpus_pipeline.py DATA OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from haulhouse.llm import decontamination, jaccard_join, packing, suffix_dedup, toxicity
from haulhouse.llm.support import corpus
from haulhouse.settings import create_session_builder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on all labels in `data_dir` and drop the documents it flags."""
    training_data = corpus.read_documents(spark, data_dir), corpus.LABELS.read(
        spark, data_dir
    )
    scored = toxicity.score_toxicity(
        _nest_other_columns(docs), toxicity.fit(*training_data)
    )
    return _unnest_other_columns(scored.filter("predicted = 0"), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate cluster, plus all rows with a null id."""
    duplicates = jaccard_join.find_duplicate_roots(docs)
    canonical_docs = docs.filter("doc_id IS NOT NULL").join(
        duplicates.select("doc_id"), "doc_id", "anti"
    )
    ranked = _nest_other_columns(canonical_docs).selectExpr(
        "*", "row_number() OVER (PARTITION BY doc_id ORDER BY text DESC) AS nth"
    )
    return _unnest_other_columns(ranked.filter("nth = 1"), docs).union(
        docs.filter("doc_id IS NULL")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents this leaves blank."""
    cleaned = suffix_dedup.remove_repeated_bytes(
        _nest_other_columns(docs), whole_characters=True
    )
    is_modified = col("n_removed") > 0
    remaining_text = col("kept_bytes").cast("string")
    updates = {"text": when(is_modified, remaining_text).otherwise(col("text"))}
    if "n_chars" in docs.columns:
        length = when(is_modified, F.length(remaining_text)).otherwise(
            col("others.n_chars")
        )
        updates["others"] = col("others").withField("n_chars", length)
    filtered = cleaned.filter(~is_modified | remaining_text.rlike(r"\S"))
    return _unnest_other_columns(filtered.withColumns(updates), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that overlap with a benchmark item in `data_dir`."""
    benchmark = corpus.BENCHMARK.read(spark, data_dir)
    flagged = decontamination.flag_contaminated(_nest_other_columns(docs), benchmark)
    return _unnest_other_columns(flagged.filter("NOT contaminated"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, materializing the output of each stage."""
    docs = corpus.read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = corpus.materialize_and_free_shuffle(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    """Convert the documents in a data directory into padded training sequences."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    spark = create_session_builder("corpus-pipeline").getOrCreate()
    packing.assemble_sequences(run(spark, args.data)).write.parquet(args.output)


def _nest_other_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting non-text columns to avoid name clashes with operator output."""
    other_columns = [docs[f"`{name}`"] for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", struct(*other_columns).alias("others"))


def _unnest_other_columns(
    nested_docs: DataFrame, original_docs: DataFrame
) -> DataFrame:
    return nested_docs.select("text", "others.*").select(
        [f"`{name}`" for name in original_docs.columns]
    )


if __name__ == "__main__":
    main()
