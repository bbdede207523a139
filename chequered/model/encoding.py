"""Encode a feature table as numeric model inputs."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequered.features.definitions import FEATURES
from chequered.functions.splits import DEFAULT_SPLIT, TRAIN, SplitSeasons, in_split
from chequered.keys import ENTRY_KEY
from chequered.operators.joins import attach
from chequered.operators.ranking import add_global_row_number
from chequered.session import run_concurrently
from chequered.sources.schemas import Schema, to_ddl
from chequered.sources.scratch import Stage, stage
from chequered.sources.tables import create_small_df, table_path, write_tables

log = logging.getLogger(__name__)

NUMERIC_INPUTS = ["grid_position", "quali_position", *FEATURES]
ENCODED_INPUTS = {"driver": "driver_encoded", "team": "team_encoded"}
INPUTS = [*NUMERIC_INPUTS, *ENCODED_INPUTS.values()]

UNSEEN_CODE = -1

_CODES_SCHEMA = {"code": "BIGINT", "series_id": "BIGINT", "label": "STRING"}
_INPUT_LIST_SCHEMA = {"position": "INT", "input": "STRING", "fill_value": "DOUBLE"}


def build_label_codes(df: DataFrame, category_col: str) -> DataFrame:
    """Assign consecutive zero-based codes to the drivers or teams of all series, including null.

    `StringIndexer` would hold every label in one process, and cardinality grows with the number
    of series.
    """
    labels_df = df.select("series_id", F.col(category_col).alias("label")).distinct()
    codes_df, _ = add_global_row_number(
        labels_df, ["series_id", F.asc_nulls_last("label")], "code"
    )
    return codes_df.select(*_CODES_SCHEMA)


def available_inputs(features: DataFrame) -> list[str]:
    """Return the numeric inputs present in `features`. Missing inputs only log a warning."""
    missing = missing_inputs(features)
    if missing:
        log.warning("the feature table lacks these inputs: %s", ", ".join(missing))
    return [name for name in NUMERIC_INPUTS if name not in missing]


def missing_inputs(features: DataFrame) -> list[str]:
    present = set(features.columns)
    return [name for name in NUMERIC_INPUTS if name not in present]


@dataclass(frozen=True)
class Encoding:
    """Label codes for drivers and teams, and the mean used to impute each numeric input."""

    SAVED_FILES = ("inputs.parquet", "driver_codes.parquet", "team_codes.parquet")

    codes: Mapping[str, DataFrame]
    fill_values: Mapping[str, float | None]

    @classmethod
    def fit(cls, features: DataFrame) -> Self:
        """Compute label codes and column means from `features`, which is scanned three times."""
        mean_exprs = [f"avg({name}) AS {name}" for name in available_inputs(features)]
        fill_values, driver_codes_df, team_codes_df = run_concurrently(
            features.sparkSession,
            lambda: features.selectExpr(*mean_exprs).first().asDict(),
            lambda: build_label_codes(features, "driver"),
            lambda: build_label_codes(features, "team"),
        )
        return cls({"driver": driver_codes_df, "team": team_codes_df}, fill_values)

    @property
    def inputs(self) -> list[str]:
        return [*self.fill_values, *ENCODED_INPUTS.values()]

    def apply(self, features: DataFrame) -> DataFrame:
        """Encode drivers and teams, cast all inputs to double and impute missing values.

        Other columns are preserved. Streaming DataFrames are supported.
        """
        for category_col, name in ENCODED_INPUTS.items():
            codes_df = self.codes[category_col].withColumnsRenamed(
                {"label": category_col, "code": name}
            )
            # A shuffle hash join on the codes avoids sorting the much larger feature table.
            features = attach(
                features, codes_df.hint("shuffle_hash"), ["series_id", category_col]
            )
        fill_values = {
            name: mean for name, mean in self.fill_values.items() if mean is not None
        }
        fill_values.update(dict.fromkeys(ENCODED_INPUTS.values(), UNSEEN_CODE))
        as_doubles = {name: F.expr(f"double({name})") for name in self.inputs}
        return features.withColumns(as_doubles).fillna(fill_values)

    def save(self, spark: SparkSession, folder: str) -> None:
        input_rows = [
            (i, name, self.fill_values.get(name)) for i, name in enumerate(self.inputs)
        ]
        tables = {
            f"{category_col}_codes": codes_df
            for category_col, codes_df in self.codes.items()
        }
        tables["inputs"] = create_small_df(spark, input_rows, _INPUT_LIST_SCHEMA)
        write_tables(spark, folder, tables)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        def read_table(name: str, schema: Schema) -> DataFrame:
            return spark.read.schema(to_ddl(schema)).parquet(table_path(folder, name))

        input_rows = sorted(read_table("inputs", _INPUT_LIST_SCHEMA).collect())
        codes = {
            category_col: read_table(f"{category_col}_codes", _CODES_SCHEMA)
            for category_col in ENCODED_INPUTS
        }
        encoded_cols = ENCODED_INPUTS.values()
        return cls(
            codes,
            {
                row.input: row.fill_value
                for row in input_rows
                if row.input not in encoded_cols
            },
        )


@dataclass(frozen=True)
class TrainingMatrix:
    """Feature rows with encoded inputs, a `label` and a `split`."""

    rows: DataFrame
    encoding: Encoding
    seasons: SplitSeasons

    @classmethod
    def build(
        cls,
        features: DataFrame,
        seasons: SplitSeasons = DEFAULT_SPLIT,
        train_only: bool = False,
    ) -> Self:
        """Encode a materialised feature table. `train_only` fits the encoding on training rows."""
        df = features.withColumns(
            {
                "label": F.col("finish_position").cast("double"),
                "split": seasons.column(),
            }
        )
        encoding = Encoding.fit(df.filter(in_split(TRAIN)) if train_only else df)
        return cls(encoding.apply(df), encoding, seasons)

    def stored(self, stage_fn: Stage = stage) -> Self:
        """Stage the matrix as Parquet so that repeated reads do not recompute the encoding."""
        columns = "row_id", *ENTRY_KEY, "split", "label", *self.encoding.inputs
        return replace(self, rows=stage_fn(self.rows.select(*columns)))

    def labelled(self, *splits: str) -> DataFrame:
        """Return the rows with a non-null label, optionally filtered to the given splits."""
        labelled_df = self.rows.filter(F.isnotnull("label"))
        return (
            labelled_df.filter(F.col("split").isin(*splits)) if splits else labelled_df
        )
