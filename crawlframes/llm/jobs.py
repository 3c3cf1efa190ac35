"""Jobs that run the training-data operators on a directory of tables. Each returns a compact report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframes.llm.hamming_search import nearest_codes, sign_code
from crawlframes.llm.jaccard_join import near_duplicate_groups
from crawlframes.llm.language_id import LanguageModel
from crawlframes.llm.main_text import BlockClassifier, main_text
from crawlframes.llm.mixing import SourceMixer, assign_cyclic_weights
from crawlframes.llm.packing import pack_texts
from crawlframes.llm.suffix_dedup import remove_repeats
from crawlframes.llm.tokens import resolve_tokenizer_path
from crawlframes.llm.warc_reader import base32_sha1, read_archives
from crawlframes.llm.warc_writer import extract_page_id, write_archives
from crawlframes.sources.scratch import resolve_output_folder
from crawlframes.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2


def read(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(input_dir, table_name))


def build_mixing_rules(mixer: SourceMixer) -> DataFrame:
    """Build rules with cyclic source weights 3, 1, 2, a budget of 1.5x the corpus and at most two epochs per source."""
    return mixer.rules(
        assign_cyclic_weights(mixer.sources, SOURCE_WEIGHTS), BUDGET_SHARE, MAX_EPOCHS
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove repeats of 100 bytes or more, and report each document's removed byte count and remaining text digest."""
    return remove_repeats(read(spark, input_dir, "documents"), 100).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_sequences(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences, and report each chunk's position and a checksum of its token ids."""
    chunks = pack_texts(
        read(spark, input_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        END_ID,
    )
    checksum_expr = "crc32(ids) AS ids_crc32"
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        checksum_expr,
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def page_articles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read(spark, input_dir, "pages")
    articles = pages.select(
        "page_id",
        "url",
        main_text(F.col("html"), BlockClassifier().fit(pages)).alias("text"),
    )
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, along with its source's size and target."""
    mixer = SourceMixer(read(spark, input_dir, "documents"))
    repetitions = mixer.repetitions(build_mixing_rules(mixer))
    return repetitions.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def nearest_embeddings(spark: SparkSession, input_dir: str, k: int = 10) -> DataFrame:
    """For each id divisible by 50, find the ``k`` nearest embeddings by Hamming distance between their sign bits."""
    codes = read(spark, input_dir, "embeddings").select(
        "vec_id", sign_code(F.col("embedding")).alias("code")
    )
    return nearest_codes(codes.filter("vec_id % 50 = 0"), codes, k)


def archived_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and report one row per record.

    Payload size and digest are computed from the bytes for response records, and read from the headers for revisits.
    """
    records = read_archives(
        write_archives(
            read(spark, input_dir, "pages"), resolve_output_folder(spark, output_dir)
        )
    )
    warc_headers = F.col("warc_headers")
    payload = F.col("payload")
    is_revisit = F.col("record_type") == "revisit"
    declared_length = F.col("http_headers")["content-length"].cast("bigint")
    declared_digest = F.substring_index(warc_headers["warc-payload-digest"], ":", -1)
    return records.select(
        extract_page_id(warc_headers["warc-record-id"]).alias("page_id"),
        F.when(is_revisit, declared_length)
        .otherwise(F.length(payload))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(base32_sha1(payload))
        .alias("payload_digest"),
        "record_type",
        extract_page_id(warc_headers["warc-refers-to"]).alias("refers_to"),
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.85."""
    return near_duplicate_groups(
        read(spark, input_dir, "documents"), words=4, threshold=0.85
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a language identification model on an 80% split, and predict the language of every document."""
    is_held_out = F.expr("crc32(CAST(doc_id AS string)) % 5 <=> 0")
    documents = read(spark, input_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    predictions = LanguageModel.fit(documents.filter("NOT held_out")).identify(
        documents
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "language.lang AS lang_pred",
        "language.score",
        "language.bits_per_byte",
    )
