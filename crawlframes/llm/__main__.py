"""Command-line entry point for the training-data jobs."""

from crawlframes import cli
from crawlframes.llm import jobs

COMMANDS = {
    "repeated-passages": jobs.repeated_passages,
    "packed-sequences": jobs.packed_sequences,
    "page-articles": jobs.page_articles,
    "source-mix": jobs.source_mix,
    "nearest-embeddings": jobs.nearest_embeddings,
    "archived-pages": jobs.archived_pages,
    "near-duplicates": jobs.near_duplicates,
    "document-languages": jobs.document_languages,
}

if __name__ == "__main__":
    cli.main(offered=COMMANDS)
