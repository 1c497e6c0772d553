"""Renaming, unpivoting, stacking and completing category domains."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def clean_header(name: str) -> str:
    """A column header without surrounding white space and byte-order mark."""
    return name.strip().lstrip("\ufeff").strip()


def conform_columns(df: DataFrame, aliases: Mapping[str, str], schema: StructType) -> DataFrame:
    """Select drifting headers under one schema.

    ``aliases`` maps each source header (compared after stripping white space and a
    byte-order mark) to a
    schema column; values are converted with ``try_cast``. Schema columns with no
    source become null.
    """
    by_clean = {clean_header(c): c for c in df.columns}
    cols = []
    for field in schema.fields:
        sources = [src for src, dst in aliases.items() if dst == field.name and src.strip() in by_clean]
        sources += [field.name] if field.name in by_clean else []
        if sources:
            src = by_clean[sources[0].strip()]
            cols.append(F.col(f"`{src}`").try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def unpivot_columns(df: DataFrame, ids: Sequence[str], columns: Sequence[tuple[str, str]],
                    ordinal: str = "ordinal", label: str = "label", value: str = "value",
                    value_type: str | None = None) -> DataFrame:
    """Turn wide columns into rows ``(ids, ordinal, label, value)``.

    ``columns`` is ``[(label, column), ...]`` in declared order. Null values are kept as
    rows. It is a narrow per-row expansion (no shuffle).
    """
    entries = []
    for i, (lab, col) in enumerate(columns, start=1):
        v = F.col(col) if value_type is None else F.col(col).cast(value_type)
        entries.append(F.struct(F.lit(i).alias(ordinal), F.lit(lab).alias(label), v.alias(value)))
    return df.select(*ids, F.inline(F.array(*entries)))


def shares_to_percent(df: DataFrame, ids: Sequence[str], columns: Sequence[tuple[str, str]],
                      precision: int = 7) -> DataFrame:
    """Wide fractions to labelled percentages ``(ids, ordinal, label, pct)``."""
    long = unpivot_columns(df, ids, columns, value="share")
    return long.withColumn("pct", (F.col("share") * 100).cast(f"decimal({precision},2)"))


def stack_years(frames: Mapping[int, DataFrame], year_column: str = "plan_year") -> DataFrame:
    """Stack yearly tables by column name, keeping duplicates, tagged with their year."""
    out = None
    for year, frame in frames.items():
        tagged = frame.withColumn(year_column, F.lit(year).cast("int"))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def stack_cohorts(frames: Mapping[str, DataFrame], ids: Sequence[str],
                  columns: Sequence[tuple[str, str]], cohort_column: str = "cohort") -> DataFrame:
    """One long table ``(cohort, ids, coverage, share)`` from per-cohort wide tables.

    Each table is unpivoted over the columns it has before stacking, so a column a
    cohort lacks gives no row while a suppressed cell gives a null share.
    """
    out = None
    for cohort, frame in frames.items():
        present = [(lab, col) for lab, col in columns if col in frame.columns]
        long = (unpivot_columns(frame, ids, present, label="coverage", value="share")
                .drop("ordinal").withColumn(cohort_column, F.lit(cohort)))
        out = long if out is None else out.unionByName(long)
    return out


def domain_frame(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small, fixed category table (the declared domain of a report).

    Built from literals inside the plan, so it runs on the JVM like any other
    expression and needs no Python worker.
    """
    fields = StructType.fromDDL(schema).fields
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)])
               for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where a null key matches a null key (a null group is a group).

    The result carries the keys once, taken from ``left``.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def complete_domain(df: DataFrame, domain: DataFrame, on: Sequence[str],
                    fill: Mapping[str, object] | None = None) -> DataFrame:
    """One row per domain entry, in the domain's columns first; missing groups get nulls
    (or ``fill`` values, e.g. 0 for counts).

    ``df`` must already be restricted to domain keys, so its size is bounded by the
    domain and broadcasting it is safe.
    """
    out = domain.join(F.broadcast(df), list(on), "left")
    if fill:
        out = out.fillna(dict(fill))
    return out


def preview(df: DataFrame, n: int, order_by: Sequence) -> DataFrame:
    """First ``n`` rows in a given, repeatable order (a top-n: each task keeps its own
    best ``n`` and only those are merged)."""
    return df.orderBy(*order_by).limit(n)
