"""Queries that run the corpus operators with production settings on a folder of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, sha2, size

from tillworks.llm import (
    derivatives,
    extraction,
    layouts,
    markov,
    mixing,
    near_duplicates,
    packing,
    pivot_search,
    quality,
    secret_scan,
    token_files,
    warc,
)
from tillworks.llm.corpus import read_table
from tillworks.llm.encoding import tokenizer_file
from tillworks.llm.token_counts import count_tokens
from tillworks.sources.scratch import folder_or_scratch

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
# Weights assigned to the sources round-robin, and the mix size as a multiple of the corpus size.
SOURCE_WEIGHTS, MIX_BUDGET = (3, 1, 2), 1.5


def addressable_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to random-access token files, and read back a checksum per document."""
    folder = folder_or_scratch(spark, output_dir)
    docs = read_table(spark, data_dir, "documents")
    token_files.write_tokens(docs, folder, tokenizer_file(WORD_TOKENIZER), END_ID)
    stored = token_files.read_tokens(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, and return each chunk's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file(BYTE_TOKENIZER), END_ID).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_counts(
    spark: SparkSession, data_dir: str, max_tokens: int = 1024
) -> DataFrame:
    """Count the bytes and tokens of each document, and flag those over the context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_file(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > max_tokens)


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Return the top ``k`` neighbours by inner product for each id divisible by ``query_stride``."""
    vectors = pivot_search.quantize(read_table(spark, data_dir, "embeddings"))
    return pivot_search.top_k(vectors, col("vec_id") % query_stride == 0, k)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base rule matches."""
    docs = read_table(spark, data_dir, "documents")
    model = markov.train_randomness_model(secret_scan.build_training_samples(docs))
    doc_spans = docs.select(
        "doc_id", secret_scan.find_spans("text", model).alias("found")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return doc_spans.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(secret_scan.format_spans(filter_spans(*base_kinds)), 256).alias(
            "base_sha256"
        ),
        secret_scan.format_spans(col("found")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words a weighted source mix takes from each document, and for which shards."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET
    ).report()


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, based on 80% word bigram overlap."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.find_components(docs, shingle_words=2)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, and whether they are typical of its language and source."""
    return quality.assess_quality(read_table(spark, data_dir, "documents")).drop(
        "fingerprint"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing menus, adverts and other boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    return extraction.extract_main_text(
        pages, extraction.train_extraction_model(layouts.generate_labelled_pages(pages))
    )


def derived_records(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the metadata and plain-text files for a folder of web archives, and read them back."""
    derivatives.build(
        spark, archive_dir, folder := folder_or_scratch(spark, output_dir)
    )
    headers = {
        "warc_type": "WARC-Type",
        "record_id": "WARC-Record-ID",
        "refers_to": "WARC-Refers-To",
        "concurrent_to": "WARC-Concurrent-To",
        "target_uri": "WARC-Target-URI",
        "warc_date": "WARC-Date",
        "source_block_digest": "WARC-Source-Block-Digest",
        "source_payload_digest": "WARC-Source-Payload-Digest",
        "block_digest": "WARC-Block-Digest",
        "content_type": "Content-Type",
    }
    columns = [warc.header(name).alias(column) for column, name in headers.items()]
    records = warc.read_records(spark, folder).filter(
        warc.header("WARC-Type") != "warcinfo"
    )
    return records.select(*columns, col("block").cast("string").alias("content"))
