"""Table definitions for a text corpus."""

from tabwright.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
BENCHMARK = Table("benchmark", {"item_id": "string", "text": "string"})
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int"})
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})
# No fixed schema: vectors are read in their stored precision, float or double.
EMBEDDINGS = Table("embeddings")
