"""Individual passenger cleaning steps: title extraction, imputation, scaling and encoding.

Every estimator is fitted on the known passengers only and applied to new ones without refitting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from tablecast.functions.text import extract_first_group, recode, token_count
from tablecast.operators.columns import nans_to_null, union_labelled
from tablecast.preprocessing.encoding import (
    CODE_COLUMNS,
    assign_new_category_codes,
    assign_codes,
    get_distinct_categories,
)
from tablecast.preprocessing.imputation import ModeImputer
from tablecast.preprocessing.scaling import RangeScaler
from tablecast.preprocessing.stage import Stage
from tablecast.sources.inputs import InputTables
from tablecast.sources.workspace import Workspace

IMPUTED_COLUMNS = ["age", "cabin", "embarked"]
SCALED_COLUMNS = ["age", "fare"]
TEXT_COLUMNS = ["sex", "ticket", "cabin", "embarked"]

# Captures the title between the comma after the surname and the next period.
TITLE_PATTERN = r", ([^.]*+)\."
# Maps each rare title to its common equivalent.
TITLE_MAPPING = {
    "Jonkheer": "Master",
    "Ms": "Miss",
    "Mlle": "Miss",
    "Mme": "Mrs",
    "Capt": "Sir",
    "Don": "Sir",
    "Major": "Sir",
    "Col": "Sir",
    "Dona": "Lady",
    "the Countess": "Lady",
}


def _extract_raw_title() -> Column:
    return extract_first_group(col("full_name"), TITLE_PATTERN)


@dataclass(eq=False)
class NameFeatureExtractor(Stage):
    """Adds ``name_tokens`` and ``title`` from a name of the form ``Surname, Title. Given``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                "name_tokens": token_count(col("full_name")),
                "title": recode(_extract_raw_title(), TITLE_MAPPING),
            }
        )


def _union_passenger_inputs(inputs: InputTables) -> DataFrame:
    passengers_by_source = {
        "known": inputs["passengers"],
        "new": inputs["new_passengers"],
    }
    return union_labelled("source", passengers_by_source)


def passenger_name_titles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each name's token count, raw title and normalised title.

    A name without a title yields null instead of failing the job.
    """
    name_features = NameFeatureExtractor().transform(
        InputTables(spark, input_dir)["passengers"]
    )
    return name_features.select(
        "passenger_id", "name_tokens", _extract_raw_title().alias("raw_title"), "title"
    )


def passenger_mode_imputation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing age, cabin and port with their modes, and count the imputed values per row.

    Saves the stage ``fill_values``.
    """
    inputs = InputTables(spark, input_dir)
    imputer = ModeImputer(IMPUTED_COLUMNS).fit(inputs["passengers"])
    Workspace(spark, output_dir).save_model("fill_values", imputer)
    null_count = sum(isnull(name).cast("int") for name in IMPUTED_COLUMNS)
    imputed_df = imputer.transform(
        nans_to_null(_union_passenger_inputs(inputs)).withColumn(
            "gaps_before", null_count
        )
    )
    filled_count = (col("gaps_before") - null_count).alias("filled_count")
    return imputed_df.select("source", "passenger_id", *IMPUTED_COLUMNS, filled_count)


def passenger_minmax_scaling(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Min-max scale age and fare to [0, 1] for known passengers; new ones may be out of range.

    Saves the stage ``ranges``.
    """
    inputs = InputTables(spark, input_dir)
    scaler = RangeScaler(SCALED_COLUMNS, "_scaled").fit(inputs["passengers"])
    Workspace(spark, output_dir).save_model("ranges", scaler)
    scaled_df = scaler.transform(_union_passenger_inputs(inputs))
    return scaled_df.select("source", "passenger_id", "age_scaled", "fare_scaled")


def _get_text_categories(passengers: DataFrame) -> DataFrame:
    return get_distinct_categories(passengers, TEXT_COLUMNS, seen_at="passenger_id")


def passenger_first_seen_codes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the values of each text column in order of first appearance by ``passenger_id``.

    Writes the table ``first_seen_codes``.
    """
    codes = assign_codes(
        _get_text_categories(InputTables(spark, input_dir)["passengers"])
    )
    codes = codes.withColumnRenamed("first_seen", "first_passenger_id")
    return Workspace(spark, output_dir).write("first_seen_codes", codes)


def category_codes_extend(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append codes for the unseen categories of new passengers, preserving existing codes.

    The first run builds the table ``category_codes`` from the known passengers. Each run appends
    only values not yet in the table, flagged ``is_new``, so the job is idempotent.
    """
    inputs = InputTables(spark, input_dir)
    table = Workspace(spark, output_dir).table("category_codes")
    if not table.exists():
        initial_codes = assign_codes(_get_text_categories(inputs["passengers"]))
        table.replace(initial_codes.select(*CODE_COLUMNS, lit(False).alias("is_new")))
    new_codes = assign_new_category_codes(
        table.read(), _get_text_categories(inputs["new_passengers"])
    )
    table.append(new_codes.withColumn("is_new", lit(True)))
    return table.read()
