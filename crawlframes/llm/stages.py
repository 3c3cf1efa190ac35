"""Pipeline stages that turn raw documents into training sequences. All but the last preserve the input columns.

Documents have ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars`` columns. Extra columns pass through regardless
of their names, and every stage returns an empty DataFrame for empty input.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframes.llm.jaccard_join import near_duplicate_groups
from crawlframes.llm.jobs import END_ID, TOKENIZER, build_mixing_rules
from crawlframes.llm.language_id import LanguageModel, has_letter
from crawlframes.llm.mixing import SourceMixer
from crawlframes.llm.packing import pack_texts
from crawlframes.llm.suffix_dedup import remove_repeats
from crawlframes.llm.tokens import resolve_tokenizer_path
from crawlframes.operators.skew import top_per_group


def keep_known_languages(
    documents: DataFrame, min_score: float = 0.5, max_bits_per_byte: float = 8.0
) -> DataFrame:
    """Fit a language identifier on the labelled documents and filter out documents in unknown languages.

    A document is dropped if its text is null or has no letters, or if no language reaches ``min_score``. An unlabelled
    document may be in a language unseen in training, so it is also dropped if its best match exceeds
    ``max_bits_per_byte``; otherwise its ``lang`` is set to that match. If no document is labelled, only those without
    letters are dropped. Duplicate rows get the same result.
    """
    model = LanguageModel.fit(documents)
    if model.is_empty:
        return documents.filter(has_letter(F.col("text")))
    predictions = model.identify(_nest_columns(documents))
    # The inline() generator blocks predicate pushdown, which would otherwise run the scoring twice.
    return _unnest_columns(
        predictions.selectExpr("columns", "text", "inline(array(language))")
        .filter(F.col("score") >= min_score)
        .filter(
            F.col("bits_per_byte")
            <= F.when(F.isnull("columns.lang"), max_bits_per_byte).otherwise(math.inf)
        )
        .withColumn(
            "columns",
            F.col("columns").withField("lang", F.coalesce("columns.lang", "lang")),
        ),
        documents,
    )


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (five-word shingles, Jaccard >= 0.8).

    Rows sharing an id are deduplicated by keeping the text that sorts last. Rows with a null id or no words are kept.
    """
    clusters = near_duplicate_groups(documents)
    nested = _nest_columns(documents).withColumn("doc_id", F.col("columns.doc_id"))
    unique_by_id = top_per_group(
        nested.filter("doc_id IS NOT NULL"), ["doc_id"], [F.desc("text")], 1, "place"
    ).drop("place")
    deduplicated = unique_by_id.join(
        clusters.filter("doc_id != component_id"), "doc_id", "left_anti"
    )
    return _unnest_columns(
        deduplicated.unionByName(nested.filter("doc_id IS NULL")), documents
    )


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Remove characters covered by a previously seen 100-byte substring and recompute ``n_chars``.

    Documents whose text is removed entirely are dropped. Texts that were already null or empty are kept as empty.
    """
    deduplicated = remove_repeats(
        documents, whole_characters=True, keep_columns=True
    ).filter("length(kept) > 0 OR n_bytes = 0")
    text = F.col("kept").cast("string")
    columns = F.col("columns").withField("n_chars", F.length(text).cast("bigint"))
    return _unnest_columns(
        deduplicated.select(text.alias("text"), columns.alias("columns")), documents
    )


def mix_sources(documents: DataFrame) -> DataFrame:
    """Upsample or downsample whole documents to bring each source near its target. Copies keep their ``doc_id``."""
    mixer = SourceMixer(documents)
    return mixer.sample(build_mixing_rules(mixer))


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the ids into 4,096-token sequences; see ``pack_texts``.

    Each piece includes a checksum of its token ids for downstream validation.
    """
    pieces = pack_texts(
        documents, resolve_tokenizer_path(TOKENIZER, tokenizer_dir), END_ID
    )
    return pieces.drop("loss_tokens", "loss_mask").withColumn(
        "ids_crc32", F.crc32("ids")
    )


def _nest_columns(documents: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a ``columns`` struct to avoid name collisions with intermediate columns."""
    return documents.select("text", F.struct("*").dropFields("text").alias("columns"))


def _unnest_columns(nested: DataFrame, original: DataFrame) -> DataFrame:
    return nested.select(
        [
            F.col(name) if name == "text" else F.col("columns")[name].alias(name)
            for name in original.columns
        ]
    )
