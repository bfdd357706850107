"""Declarative data-quality checks and their fused evaluation.

A :class:`Check` names a dataset, a metric and a threshold. :func:`evaluate`
computes all checks of all datasets with one scan per dataset: each dataset is
aggregated once, with ``GROUPING SETS`` covering the whole table and every
key that a duplicate or reference check needs, and every metric is read off
that single aggregate. Hot keys cannot skew the work because each grouping
is partially aggregated before its shuffle, and only per-key counts (never
rows) travel to the anti-joins of the reference checks.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcheck.functions.formats import FORMATS, matches_format

ROW_COUNT = "row_count"
MISSING_COUNT = "missing_count"
DUPLICATE_COUNT = "duplicate_count"
INVALID_COUNT = "invalid_count"
MIN = "min"
REFERENCE = "reference"
FAILED_ROWS = "failed_rows"

PASS, FAIL, NOT_EVALUATED = "pass", "fail", "not_evaluated"

_COMPARE = {
    ">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le,
    "=": operator.eq, "!=": operator.ne,
}


@dataclass(frozen=True)
class Check:
    """One check: a metric over a dataset compared with a bound.

    ``columns`` holds the checked column(s); ``references`` is
    ``(dataset, column)`` for reference checks; ``condition`` is a SQL row
    predicate for failed-rows checks (a row fails when it is true) and
    ``select`` the SQL expressions its failed rows are reported with;
    ``format`` names an entry of :data:`FORMATS` for validity checks.
    """

    dataset: str
    name: str
    kind: str
    columns: tuple[str, ...] = ()
    op: str = "="
    bound: float = 0
    references: tuple[str, str] | None = None
    condition: str | None = None
    select: tuple[str, ...] = ()
    format: str | None = None
    weight: int = 1
    dimension: str = "Completeness"
    domain: str = "Product"
    stage: str = "Pre-ingestion"
    attributes: Mapping[str, str] = field(default_factory=dict)

    @property
    def column(self) -> str | None:
        return ",".join(self.columns) if self.columns else None

    @property
    def rule(self) -> str:
        bound = int(self.bound) if float(self.bound).is_integer() else self.bound
        return f"{self.op} {bound}"


def threshold_outcome(value: Column, op: str, bound: float) -> Column:
    """pass when ``value op bound`` holds, fail when not, not_evaluated for null."""
    holds = _COMPARE[op](value, F.lit(bound))
    return F.when(value.isNull(), F.lit(NOT_EVALUATED)).when(holds, F.lit(PASS)).otherwise(F.lit(FAIL))


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _simple_metric(check: Check) -> tuple[Column, str] | None:
    """Per-row aggregate for checks read off the whole table, with how to combine it."""
    if check.kind == ROW_COUNT:
        return F.expr("count(1)"), "sum"
    if check.kind == MISSING_COUNT:
        return F.expr(f"count_if({_q(check.columns[0])} IS NULL)"), "sum"
    if check.kind == INVALID_COUNT:
        col = F.col(check.columns[0])
        return F.count_if(col.isNotNull() & ~matches_format(col, FORMATS[check.format])), "sum"
    if check.kind == MIN:
        return F.expr(f"CAST(min({_q(check.columns[0])}) AS DOUBLE)"), "min"
    if check.kind == FAILED_ROWS:
        return F.expr(f"count_if({check.condition})"), "sum"
    return None


def _gid(all_cols: Sequence[str], grouped: Sequence[str]) -> int:
    """``grouping_id()`` of a grouping set: bit set for each column not grouped."""
    n = len(all_cols)
    return sum(1 << (n - 1 - i) for i, c in enumerate(all_cols) if c not in grouped)


def _profile(df: DataFrame, key_sets: list[tuple[str, ...]], simple: list[tuple[str, Column]]):
    """One aggregate of a dataset: the whole table plus one grouping per key set."""
    key_cols: list[str] = []
    for ks in key_sets:
        key_cols.extend(c for c in ks if c not in key_cols)
    aggs = [F.expr("count(1) AS _rows")] + [c.alias(a) for a, c in simple]
    if key_cols:
        sets = [[]] + [list(ks) for ks in key_sets]
        return df.groupingSets(sets, *key_cols).agg(F.expr("grouping_id() AS _gid"), *aggs), key_cols
    return df.agg(*aggs).selectExpr("*", "0 AS _gid"), key_cols


def _fact(pos: int, kind: str, key: str, rows: str, value: str, key_type: str) -> str:
    return (f"named_struct('pos', {pos}, 'kind', '{kind}', 'key', CAST({key} AS {key_type}), "
            f"'rows', CAST({rows} AS BIGINT), 'value', CAST({value} AS DOUBLE))")


_VALUE = (f"CASE WHEN check_type = '{DUPLICATE_COUNT}' THEN coalesce(dup_values, 0) "
          f"WHEN check_type = '{REFERENCE}' THEN coalesce(orphans, 0) "
          "WHEN how = 'sum' THEN coalesce(metric, 0) ELSE metric END")
_OUTCOME = (f"CASE WHEN value IS NULL THEN '{NOT_EVALUATED}' "
            "WHEN (op = '>' AND value > bound) OR (op = '>=' AND value >= bound) "
            "OR (op = '<' AND value < bound) OR (op = '<=' AND value <= bound) "
            "OR (op = '=' AND value = bound) OR (op = '!=' AND value != bound) "
            f"THEN '{PASS}' ELSE '{FAIL}' END")


def evaluate(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Values and outcomes of all checks: one row per check.

    Columns: ``position`` (index in ``checks``), dataset, check_name,
    check_type, column_name, value (double), detail (the duplicate-row count
    for duplicate checks, else null), rule, outcome, weight and target (the
    referenced ``table.column`` of reference checks).

    Each dataset is scanned once. Its single aggregate is turned, by one
    projection, into fact rows: metric values, one row per repeated key
    combination, and per-key row counts of reference sources and targets.
    Two aggregations settle all facts: per (check, key), whether a source
    key is found in its target; then per check, the value.
    """
    key_sets: dict[str, list[tuple[str, ...]]] = {}
    simple: dict[str, list[tuple[str, Column]]] = {}
    how: dict[int, str] = {}

    def need(dataset: str, cols: tuple[str, ...]) -> None:
        sets = key_sets.setdefault(dataset, [])
        if cols not in sets:
            sets.append(cols)

    for i, check in enumerate(checks):
        metric = _simple_metric(check)
        if metric is not None:
            simple.setdefault(check.dataset, []).append((f"_m{i}", metric[0]))
            how[i] = metric[1]
        elif check.kind == DUPLICATE_COUNT:
            need(check.dataset, check.columns)
        elif check.kind == REFERENCE:
            need(check.dataset, check.columns)
            need(check.references[0], (check.references[1],))
        else:
            raise ValueError(f"unknown check kind {check.kind!r}")

    ref_types = {tables[c.dataset].schema[c.columns[0]].dataType.simpleString() for c in checks
                 if c.kind == REFERENCE}
    ref_types |= {tables[c.references[0]].schema[c.references[1]].dataType.simpleString() for c in checks
                  if c.kind == REFERENCE}
    key_type = ref_types.pop() if len(ref_types) == 1 else "string"

    datasets = list(dict.fromkeys([c.dataset for c in checks] + [c.references[0] for c in checks if c.references]))
    fact_frames = []
    for d in datasets:
        grouped, key_cols = _profile(tables[d], key_sets.get(d, []), simple.get(d, []))
        facts = []
        for i, check in enumerate(checks):
            if check.dataset == d and check.kind not in (DUPLICATE_COUNT, REFERENCE):
                at = f"_gid = {_gid(key_cols, ())}"
                facts.append(f"CASE WHEN {at} THEN {_fact(i, 'metric', 'NULL', 'NULL', f'_m{i}', key_type)} END")
            if check.dataset == d and check.kind == DUPLICATE_COUNT:
                at = " AND ".join([f"_gid = {_gid(key_cols, check.columns)}", "_rows > 1"]
                                  + [f"{_q(c)} IS NOT NULL" for c in check.columns])
                facts.append(f"CASE WHEN {at} THEN {_fact(i, 'dup', 'NULL', '_rows', 'NULL', key_type)} END")
            if check.kind == REFERENCE:
                for role, (ds, col) in (("src", (check.dataset, check.columns[0])), ("tgt", check.references)):
                    if ds == d:
                        at = f"_gid = {_gid(key_cols, (col,))} AND {_q(col)} IS NOT NULL"
                        facts.append(f"CASE WHEN {at} THEN {_fact(i, role, _q(col), '_rows', 'NULL', key_type)} END")
        if facts:
            fact_frames.append(grouped.selectExpr(f"explode(array({', '.join(facts)})) AS f")
                               .where("f IS NOT NULL").select("f.*"))
    all_facts = reduce(DataFrame.unionAll, fact_frames)

    per_key = all_facts.groupBy("pos", "key").agg(
        F.expr("max(CASE WHEN kind = 'metric' THEN value END) AS metric"),
        F.expr("count_if(kind = 'dup') AS dup_values"),
        F.expr("sum(CASE WHEN kind = 'dup' THEN rows END) AS dup_rows"),
        F.expr("sum(CASE WHEN kind = 'src' THEN rows END) AS src_rows"),
        F.expr("bool_or(kind = 'tgt') AS found"),
    )
    per_check = per_key.groupBy("pos").agg(
        F.expr("max(metric) AS metric"), F.expr("sum(dup_values) AS dup_values"),
        F.expr("sum(dup_rows) AS dup_rows"), F.expr("sum(CASE WHEN NOT found THEN src_rows END) AS orphans"),
    ).withColumnRenamed("pos", "position")

    # The checks as a small literal table, so every check gets a row even
    # when no fact reached it (an empty table, no repeated value, no orphan).
    spark = next(iter(tables.values())).sparkSession
    meta = spark.createDataFrame(
        [(i, c.dataset, c.name, c.kind, c.column, how.get(i, "sum"), c.op, float(c.bound), c.rule, c.weight,
          ".".join(c.references) if c.references else None) for i, c in enumerate(checks)],
        "position int, dataset string, check_name string, check_type string, column_name string, how string, "
        "op string, bound double, rule string, weight int, target string")
    # per_check holds at most one row per check, so broadcasting it is bounded.
    joined = meta.join(F.broadcast(per_check), "position", "left")
    return joined.selectExpr(
        "position", "dataset", "check_name", "check_type", "column_name", f"CAST({_VALUE} AS DOUBLE) AS value",
        f"CAST(CASE WHEN check_type = '{DUPLICATE_COUNT}' THEN coalesce(dup_rows, 0) END AS BIGINT) AS detail",
        "op", "bound", "rule", "weight", "target",
    ).selectExpr("*", f"{_OUTCOME} AS outcome").drop("op", "bound")


def failing_rows(tables: Mapping[str, DataFrame], check: Check) -> DataFrame:
    """The rows of the checked dataset that make the check fail.

    Missing: rows with a null value. Invalid: non-null values off format.
    Duplicate: rows holding a value combination held by another row.
    Reference: rows whose non-null key has no match in the target.
    Failed rows: rows meeting the condition. Null keys never fail.
    """
    df = tables[check.dataset]
    cols = check.columns
    if check.kind == MISSING_COUNT:
        return df.where(F.col(cols[0]).isNull())
    if check.kind == INVALID_COUNT:
        c = F.col(cols[0])
        return df.where(c.isNotNull() & ~matches_format(c, FORMATS[check.format]))
    if check.kind == FAILED_ROWS:
        return df.where(F.expr(check.condition))
    if check.kind == DUPLICATE_COUNT:
        not_null = reduce(operator.and_, [F.col(c).isNotNull() for c in cols])
        repeated = df.where(not_null).groupBy(*cols).count().where(F.col("count") > 1).select(*cols)
        return df.join(repeated, list(cols), "left_semi").select(*df.columns)
    if check.kind == REFERENCE:
        tgt_ds, tgt_col = check.references
        target = tables[tgt_ds].select(F.col(tgt_col).alias(cols[0])).where(F.col(cols[0]).isNotNull())
        return df.where(F.col(cols[0]).isNotNull()).join(target, cols[0], "left_anti").select(*df.columns)
    raise ValueError(f"check kind {check.kind!r} has no failing rows")


def passing_rows(tables: Mapping[str, DataFrame], check: Check) -> DataFrame:
    """Rows whose key is found, each once however often the target repeats it."""
    if check.kind != REFERENCE:
        raise ValueError("passing rows are defined for reference checks")
    col = check.columns[0]
    tgt_ds, tgt_col = check.references
    target = tables[tgt_ds].select(F.col(tgt_col).alias(col)).where(F.col(col).isNotNull())
    df = tables[check.dataset]
    return df.where(F.col(col).isNotNull()).join(target, col, "left_semi").select(*df.columns)
