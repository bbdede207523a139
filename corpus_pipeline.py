"""Training corpus pipeline: toxicity filtering, near-duplicate removal, benchmark decontamination,
secret redaction and weighted source mixing.

Each stage takes a session, the previous stage's output and the directory of the other tables, and
returns documents with the same columns. Null and empty texts pass through the first four stages
unchanged unless classified as toxic, and contribute no words to the mix. Texts are never truncated.
Other columns pass through regardless of their names or null values, and empty input produces empty
output. See the individual operators for other edge cases.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.llm.decontamination import decontaminate
from chequered.llm.frames import total_span_length
from chequered.llm.jaccard_join import drop_near_duplicates
from chequered.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from chequered.llm.secret_examples import build_seed_findings
from chequered.llm.secret_scan import fit_secret_scanner
from chequered.llm.tables import read_corpus_table
from chequered.llm.toxicity import fit_toxicity
from chequered.session import build_session
from chequered.sources.scratch import stage, workspace

MAX_TOXICITY = 0.5
MAX_BENCHMARK_OVERLAP = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `labels` table.

    One toxic passage is enough, regardless of text length. Identical texts get the same outcome,
    and a score equal to the threshold counts as toxic. Without labels, nothing is dropped.
    """
    model = fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    return (
        model.score(_nest_rows(docs))
        .filter(F.col("score") < MAX_TOXICITY)
        .select("row.*")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null ids sort last, and a row hash breaks ties. Texts with no words are not considered
    duplicates of each other, but identical rows are still deduplicated.
    """
    return drop_near_duplicates(docs)


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages found in the `benchmark` table, and drop mostly contaminated documents.

    A document with exactly half of its words removed is kept. Duplicate rows get the same result.
    """
    cleaned = decontaminate(
        _nest_rows(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    cleaned = cleaned.filter(
        total_span_length("removed_spans") <= MAX_BENCHMARK_OVERLAP * F.col("n_words")
    )
    return _unnest_with_text(cleaned, F.col("kept_text"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a mask. No rows are dropped, and duplicates get the same result.

    Long hex strings are often checksums, so the neural classifier decides whether to mask them.
    Fractional parts of decimals are preserved. Overlapping or adjacent secrets share one mask.
    """
    scanner = fit_secret_scanner(build_seed_findings(docs))
    scanned = scanner.scan(_nest_rows(docs), always_mask=("assign", "access"))
    return _unnest_with_text(scanned, F.col("redacted_text"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match source weights that cycle through 1, 2, 3.

    A null source is assigned its weight last. Documents are never split, duplicate rows count
    separately, and a hash of id and text breaks ties among documents of the same source and size.
    """
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs)))


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", keep_one_of_near_copies),
    ("decontamination", cut_benchmark_text),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage_fn) = STAGES
    with workspace(spark) as materialize:
        for _, stage_fn in upstream_stages:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        return stage(final_stage_fn(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Prepare a training corpus.")
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the prepared documents")
    args = parser.parse_args(argv)
    run(SparkSession.getActiveSession() or build_session(), args.data).write.parquet(
        args.output
    )


def _nest_rows(docs: DataFrame) -> DataFrame:
    """Select `text` and nest all columns in a `row` struct so operators cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))


def _unnest_with_text(nested_df: DataFrame, text: Column) -> DataFrame:
    """Flatten `row` with the new `text`, updating `n_chars` (if present) where the text changed."""
    row = F.col("row").withField("text", text)
    if "n_chars" in nested_df.schema["row"].dataType.names:
        n_chars = F.when(text != F.col("text"), F.length(text)).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return nested_df.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    main()
