"""Flag rows whose text contains a keyword, without a cross join."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chequered.operators.joins import attach

MAX_INLINE_KEYWORDS = 1000


def flag_keywords(
    df: DataFrame,
    text_col: str,
    keywords_df: DataFrame,
    flags: Mapping[str, str],
    max_inline: int = MAX_INLINE_KEYWORDS,
) -> DataFrame:
    """Add a boolean column per flag indicating whether `text_col` contains a keyword with its tag.

    `keywords_df` has the columns `keyword` and `tag`, and `flags` maps new column names to tags.
    Short keyword lists are inlined in the generated code to avoid a shuffle; long ones are joined.
    """
    keywords_df = keywords_df.filter(F.col("tag").isin(*flags.values()))
    keyword_rows = keywords_df.limit(max_inline + 1).collect()
    if len(keyword_rows) > max_inline:
        flagged_df = attach(
            df, _flag_by_join(df, text_col, keywords_df, flags), [text_col]
        )
        return flagged_df.fillna(False, list(flags))
    return df.withColumns(
        {
            name: _contains_any(
                text_col, {row.keyword for row in keyword_rows if row.tag == tag}
            )
            for name, tag in flags.items()
        }
    )


def _contains_any(text_col: str, keywords: set[str]) -> Column:
    if not keywords:
        return F.lit(False)
    # `greatest` keeps the expression tree flat; chained ORs would nest once per keyword.
    conditions = map(F.col(text_col).contains, sorted(keywords))
    return F.greatest(*conditions, F.lit(False))


def _flag_by_join(
    df: DataFrame, text_col: str, keywords_df: DataFrame, flags: Mapping[str, str]
) -> DataFrame:
    """Explode each distinct text into keyword-length substrings and equi-join to the keywords."""
    keyword_lengths = keywords_df.agg(F.collect_set(F.length("keyword"))).scalar()
    substrings_df = (
        df.select(text_col)
        .distinct()
        .withColumn("_lengths", keyword_lengths)
        .withColumn("_length", F.explode("_lengths"))
        .filter(F.col("_length") <= F.length(text_col))
        .withColumn(
            "_skip",
            F.explode(F.sequence(F.lit(0), F.length(text_col) - F.col("_length"))),
        )
        .select(
            text_col,
            F.substring(text_col, F.col("_skip") + 1, F.col("_length")).alias(
                "keyword"
            ),
        )
    )
    flag_aggs = [
        F.bool_or(F.col("tag") == tag).alias(name) for name, tag in flags.items()
    ]
    return substrings_df.join(keywords_df, "keyword").groupBy(text_col).agg(*flag_aggs)
