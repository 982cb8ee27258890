"""Feature steps that turn raw loans into a labelled, null-free numeric table.

Every step is a single projection (or filter) of built-in expressions, so a
chain of steps compiles into one whole-stage-codegen span with no shuffle.
The order matters and is kept by `labelled_cohort`: the label is derived
before the status is dropped, presence flags are read before the months-since
columns are filled, and fitted state (levels, medians) is learnt after the
cohort filter.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.config import DEFAULT_FEATURES, FeatureConfig
from loanlake.functions.columns import (exact_eq, exact_in, exact_name, flag, is_floating, nan_to_null,
                                        present, quoted)


def _replace(df: DataFrame, new: Mapping[str, Column]) -> DataFrame:
    """Replace columns in place, keeping column order, in one projection."""
    return df.select(*[new[c].alias(c) if c in new else exact_name(c) for c in df.columns])


def _add(df: DataFrame, new: Mapping[str, Column]) -> DataFrame:
    """Append or overwrite columns in one projection."""
    kept = [exact_name(c) for c in df.columns if c not in new]
    return df.select(*kept, *[v.alias(k) for k, v in new.items()])


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the named columns; names already absent are ignored."""
    return df.drop(*[c for c in columns if c in df.columns])


def drop_leakage(df: DataFrame, cfg: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    """Remove repayment columns known only after origination."""
    return drop_columns(df, cfg.leakage)


def drop_high_cardinality(df: DataFrame, cfg: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    """Remove the fixed free-text and high-cardinality columns; cardinality is not measured."""
    return drop_columns(df, cfg.high_cardinality)


def default_label(status: Column, cfg: FeatureConfig = DEFAULT_FEATURES) -> Column:
    """1 for an exact default status, else 0 (other statuses, variants and null)."""
    return flag(exact_in(status, cfg.default_statuses))


def encode_target(df: DataFrame, cfg: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    """Add the integer label `default`, never null."""
    return _add(df, {cfg.label: default_label(F.col(cfg.status), cfg)})


def filter_ambiguous(df: DataFrame, cfg: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    """Keep exactly the known-outcome statuses (an allow-list), then drop the status."""
    return df.where(exact_in(F.col(cfg.status), cfg.keep_statuses)).drop(cfg.status)


def joint_flag(df: DataFrame, cfg: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    """Add is_joint_app: 1 when the application type is exactly 'joint'."""
    return _add(df, {"is_joint_app": flag(exact_eq(F.col(cfg.application_type), cfg.joint_value))})


def _fill(df: DataFrame, name: str, value) -> Column:
    c = quoted(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return F.coalesce(c, F.lit(str(value)))
    if is_floating(df, name):
        return F.coalesce(nan_to_null(c), F.lit(float(value)).cast(dtype))
    return F.coalesce(c, F.lit(value).cast(dtype))


def joint_fill(df: DataFrame, cfg: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    """Fill joint columns on every row: numbers with 0, text with the level '0'."""
    return _replace(df, {c: _fill(df, c, 0) for c in cfg.joint_columns if c in df.columns})


def presence_flags(df: DataFrame, cfg: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    """Add ever_* flags: 1 when the months-since value exists, even when it is 0."""
    return _add(df, {name: flag(present(df, source)) for name, source in cfg.presence_flags})


def sentinel_fill(df: DataFrame, cfg: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    """Fill months-since columns with 999, meaning the event never happened."""
    return _replace(df, {c: _fill(df, c, cfg.sentinel) for c in cfg.months_since if c in df.columns})


def grade_rank(grade: Column, cfg: FeatureConfig = DEFAULT_FEATURES) -> Column:
    """Rank of an exact grade letter (A=1 .. G=7); anything else is null."""
    mapping = F.create_map(*[x for g, r in cfg.grade_ranks for x in (F.lit(g), F.lit(r))])
    return F.try_element_at(mapping, grade).cast("int")


def ordinal_grade(df: DataFrame, cfg: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    """Replace the grade letter by its rank in place; unknown grades become null."""
    return _replace(df, {cfg.grade: grade_rank(quoted(cfg.grade), cfg)})


def zero_fill(df: DataFrame, cfg: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    """Treat a missing count as zero."""
    return _replace(df, {c: _fill(df, c, 0) for c in cfg.zero_fill if c in df.columns})


def cleaning_steps(df: DataFrame, cfg: FeatureConfig = DEFAULT_FEATURES,
                   label_and_filter: bool = True) -> DataFrame:
    """Leakage drop, label and cohort filter, joint and delinquency handling.

    With `label_and_filter` false (scoring loans of unknown outcome) the label
    and status filter are skipped and the status column is dropped instead.
    """
    df = drop_leakage(df, cfg)
    if label_and_filter:
        df = filter_ambiguous(encode_target(df, cfg), cfg)
    else:
        df = drop_columns(df, [cfg.status])
    df = joint_fill(joint_flag(df, cfg), cfg)
    df = sentinel_fill(presence_flags(df, cfg), cfg)
    return df


def labelled_cohort(current: DataFrame, cfg: FeatureConfig = DEFAULT_FEATURES,
                    drop: Sequence[str] = ("extract_date", "loaded_at")) -> DataFrame:
    """The fixed-schema part of feature building over one record per loan."""
    return cleaning_steps(drop_columns(current, drop), cfg)


# ---------------------------------------------------------------- fitted state


def fit_levels(df: DataFrame, columns: Sequence[str], max_levels: int = 1000) -> dict[str, list[str]]:
    """Sorted distinct non-null levels of each nominal column, fitted in one job.

    Levels compare exactly and sort by code point.  The distinct counts are
    estimated first, so an identifier-like column fails fast instead of
    pulling millions of values into one buffer.
    """
    columns = [c for c in columns if c in df.columns]
    if not columns:
        return {}
    estimate = df.agg(*[F.approx_count_distinct(quoted(c), 0.05).alias(f"d{i}")
                        for i, c in enumerate(columns)]).first()
    too_many = [c for i, c in enumerate(columns) if estimate[f"d{i}"] > max_levels]
    if too_many:
        raise ValueError(f"too many levels to one-hot encode in {too_many}; limit {max_levels}")
    row = df.agg(*[F.sort_array(F.collect_set(quoted(c))).alias(f"l{i}")
                   for i, c in enumerate(columns)]).first()
    return {c: list(row[f"l{i}"]) for i, c in enumerate(columns)}


def fit_levels_and_medians(df: DataFrame, nominal: Sequence[str], median_cols: Sequence[str],
                           max_levels: int = 1000):
    """One-hot levels (with the distinct-count guard) and exact medians of a cohort."""
    return fit_levels(df, nominal, max_levels), fit_medians(df, median_cols)


def fit_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact medians of the present (non-null, non-NaN) values of each column.

    The middle value, or the mean of the two middle values on an even count;
    computed by `exact_quantiles`, so only one number per column reaches the
    driver and no task holds a whole column.
    """
    from loanlake.operators.quantiles import exact_quantiles
    columns = [c for c in columns if c in df.columns]
    if not columns:
        return {}
    structs = [F.struct(F.lit(c).alias("column_name"),
                        nan_to_null(quoted(c).cast("double")).alias("v")) for c in columns]
    pairs = df.select(F.inline(F.array(*structs)))
    rows = exact_quantiles(pairs, "v", [0.5], ["column_name"], ["median"]).collect()
    found = {r["column_name"]: r["median"] for r in rows}
    return {c: found.get(c) for c in columns}


def one_hot_names(levels: Mapping[str, Sequence[str]]) -> list[tuple[str, str, str]]:
    """(column, level, output name) for every level but the first of each column."""
    return [(c, lvl, f"{c}_{lvl}") for c, lv in levels.items() for lvl in list(lv)[1:]]


def one_hot_encode(df: DataFrame, levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replace each nominal column by booleans `<column>_<level>`, first level dropped.

    A missing or unseen value is false in every column.  The booleans are
    appended after the remaining columns, in column then level order.
    """
    names = one_hot_names(levels)
    seen = {c.lower() for c in df.columns if c not in levels}
    for _, _, out in names:
        if out.lower() in seen:
            raise ValueError(f"one-hot column {out!r} collides with another column")
        seen.add(out.lower())
    kept = [exact_name(c) for c in df.columns if c not in levels]
    dummies = [quoted(c).eqNullSafe(F.lit(lvl)).alias(out) for c, lvl, out in names]
    return df.select(*kept, *dummies)


def fill_values(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Fill null and NaN with fitted values; a column with no fitted value stays as it is."""
    new = {}
    for c, v in values.items():
        if c in df.columns:
            x = nan_to_null(quoted(c).cast("double"))
            new[c] = x if v is None else F.coalesce(x, F.lit(float(v)))
    return _replace(df, new)


def encode_categoricals(df: DataFrame, levels: Mapping[str, Sequence[str]],
                        medians: Mapping[str, float | None],
                        cfg: FeatureConfig = DEFAULT_FEATURES) -> DataFrame:
    """Grade rank, one-hot columns, free-text drop, median and zero fill, in that order."""
    df = ordinal_grade(df, cfg)
    df = one_hot_encode(df, levels)
    df = drop_high_cardinality(df, cfg)
    df = fill_values(df, medians)
    return zero_fill(df, cfg)


def state_to_json(levels: Mapping[str, Sequence[str]], medians: Mapping[str, float | None]) -> str:
    return json.dumps({"levels": {k: list(v) for k, v in levels.items()}, "medians": dict(medians)})
