"""Decode HTTP response bodies to text using their headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframes.functions.charsets import decode_body_column, header_value
from crawlframes.functions.pages import is_html


def decode_bodies(fetches: DataFrame) -> DataFrame:
    """Replace ``headers`` and ``body`` with ``content_type``, ``charset``, ``html`` and ``lossy``.

    The last three are null unless there is an HTML body.
    """
    content_type = F.col("content_type")
    decoded_body = decode_body_column(
        F.when(is_html(content_type), F.col("body")), content_type
    )
    with_content_type = fetches.withColumn(
        "content_type", header_value("headers", "Content-Type")
    )
    return with_content_type.select("*", F.inline(F.array(decoded_body))).drop(
        "headers", "body"
    )
