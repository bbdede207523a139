"""Predefined corpus reports. Each runs one operator over a full table and summarises its output."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.llm.chat import (
    digest_conversations,
    format_conversations,
    add_text_parts,
)
from chequered.llm.decontamination import decontaminate
from chequered.llm.frames import total_span_length
from chequered.llm.jaccard_join import jaccard_join
from chequered.llm.labels import HoldoutSplit
from chequered.llm.lexical_index import LexicalIndex
from chequered.llm.lexical_search import search_top_documents
from chequered.llm.mixing import assign_cyclic_weights, plan_mix
from chequered.llm.periodic_runs import collapse_runs
from chequered.llm.quality import fit_quality
from chequered.llm.search import is_finite, top_inner_products
from chequered.llm.secret_examples import build_seed_findings
from chequered.llm.secret_patterns import RULE_PATTERNS
from chequered.llm.secret_scan import fit_secret_scanner
from chequered.llm.substring_dedup import remove_repeated_words
from chequered.llm.suffix_dedup import remove_repeated_bytes
from chequered.llm.tables import read_corpus_table
from chequered.llm.tokens import TokenCounter
from chequered.llm.toxicity import fit_toxicity
from chequered.llm.warc import write_archive
from chequered.operators.joins import attach
from chequered.sources.scratch import new_scratch_path, stage, temporary_folder


def chat_digests(turns: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Format plain-text conversations and compute digests of the content parsed from the output."""
    formatted = format_conversations(add_text_parts(turns), TokenCounter(vocabulary))
    return digest_conversations(formatted)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every 50th embedding's top five neighbours by inner product, quantising to 1/256."""
    quantised = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_finite("embedding")
    )
    vectors = vectors.withColumn("embedding", quantised)
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets and probabilities, with counts and a digest of rule matches."""

    def format_spans(secrets: Column | str) -> Column:
        spans = F.transform(
            secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(spans, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    docs = read_corpus_table(spark, data_dir, "documents")
    scanned = fit_secret_scanner(build_seed_findings(docs)).scan(docs)
    return scanned.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_PATTERNS
        ],
        F.sha2(format_spans(filter_by_kind(*RULE_PATTERNS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        F.col("secrets.probability").alias("probabilities"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarise the matching items."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontaminate(docs, items).select(
        "doc_id",
        "n_words",
        total_span_length("removed_spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("item_ids") > 0).alias("contaminated"),
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and its number of similar documents."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document when source weights cycle through 1, 2, 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs))
    words_taken = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        words_taken,
        "source",
        "rate",
        "copies",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    docs = remove_repeated_words(read_corpus_table(spark, data_dir, "documents"))
    return docs.select(
        "doc_id",
        "n_words",
        total_span_length("removed_spans").alias("n_removed"),
        _kept_words_digest().alias("kept_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes removed as duplicates of earlier text, and hash the rest."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        total_span_length("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    return _classify(
        spark, data_dir, fit_quality, HoldoutSplit(folds=4, remainder=2), threshold=0.7
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    return _classify(
        spark, data_dir, fit_toxicity, HoldoutSplit(folds=5, remainder=0), threshold=0.5
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Report each document's longest periodic run, with digests of all runs and collapsed text."""
    sortable_runs = F.transform(
        "runs", lambda run: F.struct(-run.length, run.alias("run"))
    )
    longest = F.array_min(sortable_runs)["run"]
    fields = "start", "length", "period"
    lines = F.transform(
        "runs", lambda r: F.format_string("%s,%s,%s\n", *map(r.getField, fields))
    )
    return collapse_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[longest[field].alias(field) for field in fields],
        F.call_function("div", 1000 * longest.length, longest.period).alias(
            "exponent_milli"
        ),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        _kept_words_digest().alias("collapsed_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, then read back each record's payload summary and revisit target."""
    archive = write_archive(
        read_corpus_table(spark, data_dir, "pages"), new_scratch_path(spark, "warc")
    )
    payload_summary = F.struct(
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    ).alias("payload")
    columns = "page_id", "record_id", "record_type", "refers_to_record"
    records = stage(archive.read().select(*columns, payload_summary))
    responses = records.filter("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "payload"
    ).distinct()
    revisits = records.filter("record_type = 'revisit'").drop("payload")
    revisits = attach(revisits, originals, ["refers_to_record"])
    resolved_records = responses.unionByName(revisits, allowMissingColumns=True)
    return resolved_records.select("page_id", "payload.*", "record_type", "refers_to")


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    with temporary_folder(spark) as index_dir:
        return search_top_documents(LexicalIndex.build(docs, index_dir), items, k=50)


def _kept_words_digest() -> Column:
    """Return the SHA-256 digest of the words in `kept_text`, joined by single spaces."""
    normalised = F.regexp_replace(
        F.coalesce("kept_text", F.lit("")), r"\s{2,}|[\t-\r]", " "
    )
    return F.sha2(F.trim(normalised), 256)


def _classify(
    spark: SparkSession,
    data_dir: str,
    fit: Callable,
    holdout: HoldoutSplit,
    threshold: float,
) -> DataFrame:
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = fit(docs, labels.filter(~holdout.contains())).score(docs)
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", holdout.contains().alias("held_out"), "score", predicted
    )
