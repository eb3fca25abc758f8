"""Correlation tables (one aggregate pass) and column profiles (one value histogram).

Each pair uses exactly the rows where both columns are filled (pairwise
complete).  Results are unpivoted from the single aggregate row with
``inline``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, ByteType, DoubleType, FloatType, IntegerType, LongType, MapType,
                               ShortType, StructField, StructType)

from funnelcake.operators.quantiles import histogram_quantiles
from funnelcake.session import ensure_checkpoint_dir

NUMERIC_TYPES = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns of integer or floating type, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _safe_corr(a: str, b: str):
    """Pearson correlation over rows where both are filled; NULL for < 2 rows or zero variance.

    Written as covariance / (sd * sd) with ``try_divide`` because ``corr``
    raises a division-by-zero error under ANSI mode when a variance is 0.
    """
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x, y = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def correlations_with(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """(feature, correlation with ``target``, rows where both are filled)."""
    aggs = []
    for f in features:
        aggs.append(F.struct(F.lit(f).alias("feature"), _safe_corr(f, target).alias("correlation"),
                             F.count(F.when(F.col(f).isNotNull() & F.col(target).isNotNull(), 1)).alias("n")))
    return df.agg(F.array(*aggs).alias("_rows")).select(F.inline("_rows"))


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns (diagonal included).

    Each unordered pair is aggregated once and mirrored; the diagonal is 1
    wherever the column has two or more filled rows and non-zero variance.
    """
    cols = columns or numeric_columns(df)
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            if a == b:
                val = F.when(_safe_corr(a, a).isNotNull(), F.lit(1.0))
            else:
                val = _safe_corr(a, b)
            pairs.append((a, b, val))
    row = df.agg(*[v.alias(f"c{k}") for k, (_, _, v) in enumerate(pairs)])
    structs = []
    for k, (a, b, _) in enumerate(pairs):
        structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"c{k}").alias("correlation")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"),
                                    F.col(f"c{k}").alias("correlation")))
    return row.select(F.inline(F.array(*structs)))


def _value_text(field: StructField) -> Column:
    """Text that two values of a column share only if they are equal; '' for fractions, which compare as numbers."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return F.when(c.isNotNull(), F.lit(""))
    if isinstance(field.dataType, BinaryType):
        return F.hex(c)
    if isinstance(field.dataType, (StructType, ArrayType, MapType)):
        return F.when(c.isNotNull(), F.to_json(F.struct(c), {
            "ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}))
    return c.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per top-level column: type, NULLs, distinct values, quartiles and mean of numbers.

    All columns' values are counted in one histogram of (column, value), stored once: distinct values are its rows per
    column, and quartiles come from its running totals.
    """
    fields = df.schema.fields
    numeric = [isinstance(f.dataType, NUMERIC_TYPES) for f in fields]
    none = F.lit(None).cast("double")
    numbers = [F.col(f"`{f.name}`").cast("double") if is_number else none for f, is_number in zip(fields, numeric)]
    ensure_checkpoint_dir(df.sparkSession)
    histogram = (df.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("column"), _value_text(f).alias("text"), numbers[k].alias("number"))
        for k, f in enumerate(fields)])))
        .filter(F.col("text").isNotNull()).groupBy("column", "text", "number").agg(F.count("*").alias("copies"))
        .checkpoint())
    quartiles = histogram_quantiles(histogram, "column", "number", "copies", [0.25, 0.5, 0.75])
    values = (histogram.groupBy("column").agg(F.count("*").alias("distinct_values"))
              .join(quartiles, "column", "left"))
    facts = df.agg(F.array(*[F.struct(
        F.lit(k).alias("column"), F.lit(f.name).alias("column_name"),
        F.lit(f.dataType.simpleString()).alias("data_type"), F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(f"`{f.name}`").isNull()).alias("nulls"), F.min(numbers[k]).alias("min"),
        F.max(numbers[k]).alias("max"), F.avg(numbers[k]).alias("mean")) for k, f in enumerate(fields)]).alias("facts"))
    return facts.select(F.inline("facts")).join(values, "column", "left").select(
        (F.col("column") + 1).alias("ordinal"), "column_name", "data_type", "rows", "nulls",
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"), "min",
        F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("median"), F.col("quantiles")[2].alias("q3"),
        "max", "mean").orderBy("ordinal")
