"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every
stage except the last preserves its input columns. See the operator docstrings for how nulls, empty
texts and duplicate rows are handled. An empty corpus produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, length, struct, when

from tillworks.llm import markov, mixing, near_duplicates, packing, quality, secret_scan
from tillworks.llm.corpus import materialize_lookup, read_table
from tillworks.llm.encoding import tokenizer_file
from tillworks.llm.queries import BYTE_TOKENIZER, END_ID, MIX_BUDGET, SOURCE_WEIGHTS
from tillworks.sources.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or outliers within their peer group."""
    assessments = quality.assess_quality(docs)
    rejected = materialize_lookup(
        assessments.filter(~col("kept")).select("doc_id", "fingerprint")
    )
    same_id = docs["doc_id"].eqNullSafe(rejected["doc_id"])
    same_content = quality.fingerprint(docs) == rejected["fingerprint"]
    return docs.join(rejected, same_id & same_content, "anti")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Rows with the same id are reduced to one. Rows with a null id never match and are all kept.
    """
    grouped = near_duplicates.find_components(docs, shingle_words=5).groupBy("doc_id")
    id_stats = grouped.agg(F.max("kept").alias("kept"), count("*").alias("n_rows"))
    duplicate_ids = materialize_lookup(
        id_stats.filter(~col("kept") | (col("n_rows") > 1)).drop("n_rows")
    )
    deduplicated = docs.join(
        duplicate_ids.filter("kept"), "doc_id", "semi"
    ).dropDuplicates(["doc_id"])
    return (
        docs.join(duplicate_ids, "doc_id", "anti").union(deduplicated).to(docs.schema)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each detected secret with a placeholder, leaving other documents unchanged."""
    model = markov.train_randomness_model(secret_scan.build_training_samples(docs))
    redacted_text = secret_scan.redact(
        col("text"), secret_scan.find_spans("text", model)
    )
    scanned_df = docs.select(struct("*").alias("doc"), redacted_text.alias("clean"))
    redacted_doc = col("doc").withField("text", col("clean"))
    redacted_doc = redacted_doc.withField("n_chars", length("clean").cast("bigint"))
    output_doc = when(col("clean") != col("doc.text"), redacted_doc).otherwise(
        col("doc")
    )
    return scanned_df.select(inline(array(output_doc)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, in shuffled shards."""
    mix = mixing.mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET
    )
    return mix.documents(docs).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2,048-token sequences, returning one row per piece."""
    return packing.pack_documents(docs, tokenizer_file(BYTE_TOKENIZER), END_ID)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
