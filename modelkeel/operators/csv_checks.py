"""Line-by-line validation of raw example files.

Spark's CSV reader is too lenient for this: it accepts ``1.5f`` and ``Infinity`` as numbers and cannot
report which field is invalid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelkeel.functions.numeric import is_finite, quoted
from modelkeel.operators.features import feature_name
from modelkeel.sources.tables import FEATURES

# A decimal number in ASCII digits, with optional sign and exponent.
DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# Plain decimal notation, limited in length so that it cannot overflow a double.
PLAIN_DECIMAL_PATTERN = r"-?+[0-9]{1,99}+\.?+[0-9]{0,99}+"
# A missing value: an empty string or NaN (case-insensitive).
MISSING_VALUE_PATTERN = r"(?i:nan)?"


def _is_finite_or_missing(field: Column) -> Column:
    text = F.trim(field)
    is_missing = text.rlike(rf"\A{MISSING_VALUE_PATTERN}\z")
    return F.when(
        text.rlike(rf"\A{DECIMAL_PATTERN}\z"), is_finite(text.try_cast("double"))
    ).otherwise(is_missing)


def check_numbered_lines(
    lines: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Run ``check_lines`` on lines that start with a ``row_id``.

    An otherwise valid line with an invalid ID gets the verdict bad_id.
    """
    first_field = F.substring_index("line_text", ",", 1)
    split_cols = {
        "row_id": first_field.try_cast("bigint"),
        "_whole": F.col("line_text"),
        "line_text": F.substr("line_text", F.length(first_field) + 2),
    }
    verdict = F.when(
        (F.col("verdict") == "ok") & F.isnull("row_id"), "bad_id"
    ).otherwise(F.col("verdict"))
    output_cols = {
        "line_text": F.col("_whole"),
        "n_fields": F.size(F.split("_whole", ",")),
        "verdict": verdict,
    }
    return (
        check_lines(lines.withColumns(split_cols), features)
        .withColumns(output_cols)
        .drop("_whole")
    )


def check_lines(
    lines: DataFrame, features: Sequence[str] = FEATURES, good: Sequence[str] = ("ok",)
) -> DataFrame:
    """Validate every line after the header and parse those whose verdict is in ``good``.

    Adds ``verdict`` (the first of blank, header, field_count, bad_number and bad_target that
    applies, else ok), ``n_fields`` and ``bad_column``. Accepted lines also get ``n_missing``, the typed
    features and ``target``. Fields are split at every comma and surrounding spaces are ignored. A single
    regex is the fast path for typical lines; only the rest are validated field by field.
    """
    n_features = len(features)
    fields = F.col("_fields")
    is_fast_path = F.col("_usual")
    verdict = F.col("verdict")
    first_invalid = (
        F.array_position(
            F.transform(F.slice(fields, 1, n_features), _is_finite_or_missing), False
        ).cast("int")
        - 1
    )
    bad_column = F.when(verdict == "bad_number", feature_name(features)).when(
        verdict == "bad_target", "target"
    )
    validated_df = (
        lines.filter(F.col("line_no") != 1)
        .withColumn("_fields", F.split("line_text", ","))
        .withColumn(
            "_usual",
            F.col("line_text").rlike(
                rf"\A({PLAIN_DECIMAL_PATTERN},){{{n_features}}}[01]\z"
            ),
        )
        .withColumns(
            {
                "n_fields": F.size(fields),
                "feature_no": F.when(~is_fast_path, first_invalid),
            }
        )
        .withColumn(
            "verdict",
            F.when(is_fast_path, "ok")
            .when(F.trim("line_text") == "", "blank")
            .when(
                F.transform(fields, lambda field: F.trim(field))
                == F.lit([*features, "target"]),
                "header",
            )
            .when(F.col("n_fields") != n_features + 1, "field_count")
            .when(F.col("feature_no") >= 0, "bad_number")
            .when(~F.trim(F.get(fields, n_features)).isin("0", "1"), "bad_target")
            .otherwise("ok"),
        )
        .withColumn("bad_column", bad_column)
        .withColumn("_fields", F.when(verdict.isin(*good), fields))
    )
    feature_exprs = [
        f"nanvl(try_cast(get(_fields, {index}) AS double), NULL) AS {quoted(name)}"
        for index, name in enumerate(features)
    ]
    n_missing = F.expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in features))
    return (
        validated_df.selectExpr(
            "*",
            *feature_exprs,
            f"try_cast(get(_fields, {n_features}) AS int) AS target",
        )
        .withColumn("n_missing", F.when(verdict.isin(*good), n_missing))
        .drop("_fields", "_usual", "feature_no")
    )
