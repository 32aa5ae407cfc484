"""Jobs and pipeline stages that run the corpus operators with their production settings."""

from __future__ import annotations

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    stack,
    struct,
    trim,
)

from tabwright.llm.collocations import CollocationMiner
from tabwright.llm.decontamination import Decontaminator
from tabwright.llm.jaccard_join import JaccardJoin
from tabwright.llm.language_model import SuffixTreeModel
from tabwright.llm.merkle import MerkleManifest
from tabwright.llm.mixing import MixPlan, mix_sources
from tabwright.llm.neighbours import search_by_dimension
from tabwright.llm.packing import assemble_sequences, pack
from tabwright.llm.quality import QualityClassifier, with_host_and_path
from tabwright.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from tabwright.llm.token_counts import count_tokens
from tabwright.llm.token_ids import tokenize_documents
from tabwright.llm.tokenizer_files import tokenizer_path
from tabwright.llm.url_filter import apply_url_rules
from tabwright.runtime import ScratchTables
from tabwright.sources.tables import Source, read_table

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 0
PHRASES_PER_LANGUAGE = 2000
MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(</\1>|\z)|<!--.*?(-->|\z)|<[^<>]*+>"


def _fit_quality_classifier(spark: SparkSession, source: Source) -> QualityClassifier:
    """Build the quality classifier. Documents have no URL, so their source and language serve as host and path."""
    return QualityClassifier(
        read_table(spark, source, LABELS), host="source", path="lang"
    )


def _build_source_mix(docs: DataFrame) -> MixPlan:
    return mix_sources(
        docs,
        lambda names: list(islice(cycle(SOURCE_WEIGHTS), len(names))),
        scale=1.5,
        max_epochs=2,
    )


def _pieces(docs: DataFrame, tokenizers: str | None) -> DataFrame:
    return tokenize_documents(
        docs,
        tokenizer_path(PACKING_TOKENIZER, tokenizers),
        SEQUENCE_LENGTH,
        END_OF_DOCUMENT_ID,
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, source: Source
) -> DataFrame:
    """Pipeline stage: drop the documents that the quality classifier rejects.

    Null and blank texts are dropped. Duplicate rows are kept or dropped together, null ids get no special handling,
    and an empty input gives an empty result.
    """
    return _fit_quality_classifier(spark, source).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, source: Source
) -> DataFrame:
    """Pipeline stage: deduplicate at a Jaccard threshold of 0.8 on five-word shingles, keeping the smallest id.

    Null ids sort last, and one copy of duplicate rows is kept. Texts without words never match and are all kept.
    """
    return JaccardJoin().deduplicate(docs)


def mix_documents(spark: SparkSession, docs: DataFrame, source: Source) -> DataFrame:
    """Pipeline stage: resample documents according to the source mix, with at most two copies of each.

    Null counts as its own source, duplicate rows are separate documents, and texts without words are never sampled.
    """
    return _build_source_mix(docs).whole_documents(docs)


def pack_documents(
    spark: SparkSession, docs: DataFrame, source: Source, tokenizers: str | None = None
) -> DataFrame:
    """Pipeline stage: return one row per document chunk, with its token id checksum and its position in a sequence.

    A null text yields only the end-of-document id, and long texts are split. Every row is packed, including those
    with null or duplicate ids.
    """
    return pack(
        _pieces(docs, tokenizers).withColumn("ids_crc32", crc32("ids")).drop("ids"),
        SEQUENCE_LENGTH,
    )


def url_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Allow or block each page by the longest host and path rule matching its URL. Unmatched pages are allowed."""
    fields = [lit(field) for rule in URL_RULES for field in rule]
    rules = spark.range(1).select(
        stack(lit(len(URL_RULES)), *fields).alias("verdict", "host", "path")
    )
    return apply_url_rules(
        read_table(spark, source, PAGES).select("page_id", "url"), rules
    ).drop("url")


def source_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Count the words each document contributes to a mix of 150% of the corpus, with source weights cycling 5, 2, 1."""
    return _build_source_mix(read_table(spark, source, DOCUMENTS)).ledger()


def token_counts(
    spark: SparkSession, source: Source, tokenizers: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents with more than 1024 tokens."""
    counts = count_tokens(
        read_table(spark, source, DOCUMENTS),
        tokenizer_path(COUNTING_TOKENIZER, tokenizers),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def packed_pieces(
    spark: SparkSession, source: Source, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, splitting only those that exceed that length."""
    return pack_documents(
        spark, read_table(spark, source, DOCUMENTS), source, tokenizers
    )


def training_sequences(
    spark: SparkSession, source: Source, tokenizers: str | None = None
) -> DataFrame:
    """Build training sequences of token ``ids`` by quality filtering, deduplicating, mixing and packing.

    Each sequence also lists the document id, offset, mix slot and epoch of each of its chunks.
    """
    with ScratchTables(spark) as scratch:
        docs = read_table(spark, source, DOCUMENTS)
        for stage in (keep_good_documents, drop_near_duplicates):
            docs = scratch.store(stage(spark, docs, source))
        mixed = (
            _build_source_mix(docs)
            .placed_documents(docs)
            .select(struct("doc_id", "slot", "epoch").alias("doc_id"), "text")
        )
        sequences = assemble_sequences(
            pack(_pieces(mixed, tokenizers), SEQUENCE_LENGTH)
        )
    return sequences.withColumns(
        {f"{name}s": col("doc_ids")[name] for name in ("slot", "epoch", "doc_id")}
    )


def nearest_neighbours(spark: SparkSession, source: Source) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20, excluding itself."""
    vectors = read_table(spark, source, EMBEDDINGS)
    return search_by_dimension(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def quality_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the probability that each document is high quality from its text, source and language in that source."""
    return _fit_quality_classifier(spark, source).score(
        read_table(spark, source, DOCUMENTS)
    )


def page_quality_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the probability that each page is high quality from its markup-free text, host and first path segment.

    Pages have no labels, so the text model is trained on the labelled documents.
    """
    text = trim(
        regexp_replace(regexp_replace("html", MARKUP_PATTERN, " "), r"\s+", " ")
    )
    pages = read_table(spark, source, PAGES).select(
        col("page_id").alias("doc_id"), "url", text.alias("text")
    )
    labels = read_table(spark, source, LABELS)
    docs = read_table(spark, source, DOCUMENTS)
    return (
        QualityClassifier(labels, labelled_docs=docs)
        .score(with_host_and_path(pages))
        .withColumnRenamed("doc_id", "page_id")
    )


def similar_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's component and link count, at a Jaccard threshold of 0.9 on three-word shingles."""
    return JaccardJoin(width=3, threshold=0.9).components(
        read_table(spark, source, DOCUMENTS)
    )


def language_model_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score all documents with a suffix tree model, holding a seventh out of training. Null ids are not held out."""
    docs = read_table(spark, source, DOCUMENTS)
    model = SuffixTreeModel.fit(docs.filter(~_is_held_out()), keep_tree=False)
    scores = model.score(docs).withColumns(
        {"held_out": _is_held_out(), "train_tokens": lit(model.n_tokens)}
    )
    train_tokens = col("train_tokens").cast("bigint")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def benchmark_leaks(spark: SparkSession, source: Source) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and summarize the matching items."""
    report = Decontaminator(read_table(spark, source, BENCHMARK)).report(
        read_table(spark, source, DOCUMENTS)
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(item_ids, ','), 256) as items_sha256",
        "n_hit > 0 as contaminated",
    )


def leaked_items(spark: SparkSession, source: Source) -> DataFrame:
    """For each benchmark item, return the count and smallest id of the documents that contain any of its 10-grams."""
    return Decontaminator(read_table(spark, source, BENCHMARK)).item_report(
        read_table(spark, source, DOCUMENTS)
    )


def redacted_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Return all documents, with each span that matches the benchmark replaced by a marker."""
    docs = Decontaminator(read_table(spark, source, BENCHMARK)).redact(
        read_table(spark, source, DOCUMENTS)
    )
    return docs.withColumn("n_chars", length("text").cast("bigint"))


def collocations(spark: SparkSession, source: Source) -> DataFrame:
    """Return each language's 2000 most cohesive phrases of two to four words, with a minimum frequency of 30."""
    return CollocationMiner().best(
        read_table(spark, source, DOCUMENTS), PHRASES_PER_LANGUAGE
    )


def document_manifest(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's digest, the Merkle roots of its language and of the corpus, and its inclusion proof."""
    return MerkleManifest().build(read_table(spark, source, DOCUMENTS))
