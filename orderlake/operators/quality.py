"""Declarative data-quality rules.

A row rule is a violation predicate over a frame's columns, so any set of
row rules on one table runs as a single aggregate: one scan, one row of
counts, then one report row per rule in rule order.  A uniqueness rule
adds a group-by on its key below that aggregate, still in the same scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.casts import text_to_double, text_to_int, text_to_utc_timestamp


class QualityGateError(RuntimeError):
    """Raised after the report is saved when any rule failed."""


@dataclass(frozen=True)
class Rule:
    """One check: its name, the columns it needs and what a violating row is.

    ``unique_key`` makes it a uniqueness rule: violations are the non-NULL
    values of that column minus its distinct non-NULL values.
    """
    name: str
    needs: tuple[str, ...]
    violation: Column | None = None
    unique_key: str | None = None


def _status(violations: Column) -> Column:
    return F.when(violations == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))


def applicable(df: DataFrame, rules: list[Rule]) -> list[Rule]:
    """Rules whose input columns all exist; the others produce no row."""
    return [r for r in rules if all(c in df.columns for c in r.needs)]


def rule_counts(df: DataFrame, rules: list[Rule], by: tuple[str, ...] = ()) -> DataFrame:
    """Each rule's violation count as column ``v<i>``: one row, or one per value of ``by``."""
    row_rules = [(i, r) for i, r in enumerate(rules) if r.unique_key is None]
    keys = sorted({r.unique_key for r in rules if r.unique_key is not None})
    if len(keys) > 1:
        raise ValueError("one uniqueness key per report")
    if not keys:
        aggs = [F.count_if(r.violation).alias(f"v{i}") for i, r in row_rules]
        return df.groupBy(*by).agg(*aggs) if aggs else df.sparkSession.range(1).select()
    key = keys[0]
    # Per key: its row count and each row rule's violations; the partial
    # aggregate before the shuffle keeps a hot key (or NULL) to one row per task.
    per_key = df.groupBy(*by, key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(r.violation).alias(f"v{i}") for i, r in row_rules])
    totals = [F.coalesce(F.sum(f"v{i}"), F.lit(0)).cast("bigint").alias(f"v{i}") for i, _ in row_rules]
    for i, r in enumerate(rules):
        if r.unique_key is not None:
            extra = F.when(F.col(key).isNotNull(), F.col("_n") - 1).otherwise(F.lit(0))
            totals.append(F.coalesce(F.sum(extra), F.lit(0)).cast("bigint").alias(f"v{i}"))
    return per_key.groupBy(*by).agg(*totals)


def quality_report(df: DataFrame, rules: list[Rule], by: tuple[str, ...] = ()) -> DataFrame:
    """``(check_name, status, violations)`` per applicable rule, in rule order.

    With ``by``, each group of rows is judged alone and its key columns lead.
    Every rule runs even when an earlier one fails.
    """
    rules = applicable(df, rules)
    if not rules:
        return df.sparkSession.createDataFrame([], "check_name string, status string, violations bigint")
    counts = rule_counts(df, rules, by)
    rows = F.array(*[F.struct(F.lit(r.name).alias("check_name"),
                              F.col(f"v{i}").cast("bigint").alias("violations"))
                     for i, r in enumerate(rules)])
    return (counts.select(*by, F.inline(rows))
            .select(*by, "check_name", _status(F.col("violations")).alias("status"), "violations"))


def save_report(report: DataFrame, path: str) -> DataFrame:
    """Write the report (replacing any earlier one) and return the stored rows."""
    report.coalesce(1).write.mode("overwrite").parquet(path)
    return report.sparkSession.read.parquet(path)


def quality_gate(report: DataFrame, path: str) -> DataFrame:
    """Save the report first, then raise if any rule failed."""
    stored = save_report(report, path)
    failed = [r["check_name"] for r in stored.filter(F.col("status") == "FAIL")
              .select("check_name").collect()]
    if failed:
        raise QualityGateError(f"quality checks failed: {failed}; report at {path}")
    return stored


# Row rules shared by uploads and silver.  Upload rules read the raw text and
# conform it inline; silver rules read the typed columns.

def _price_positive(price: Column) -> Column:
    return ~F.coalesce((price > 0) & ~F.isnan(price), F.lit(False))


def _quantity_positive(quantity: Column) -> Column:
    return ~F.coalesce(quantity > 0, F.lit(False))


# Largest absolute amount a DECIMAL(10,2) holds.
DECIMAL_10_2_MAX = 99999999.99
# Longest name the source table accepts, in code points.
NAME_MAX_LENGTH = 255


def _constraint_rules(order_id: Column, quantity: Column, price: Column) -> list[Rule]:
    """The source table's declared constraints as rules, in declaration order."""
    return [
        Rule("order_id unique", ("order_id",), unique_key="_order_id"),
        Rule("order_id not null", ("order_id",), order_id.isNull()),
        Rule("customer_name not null", ("customer_name",), F.col("customer_name").isNull()),
        Rule("product_name not null", ("product_name",), F.col("product_name").isNull()),
        Rule("quantity not null", ("quantity",), quantity.isNull()),
        Rule("price not null", ("price",), price.isNull()),
        Rule("customer_name length <= 255", ("customer_name",),
             F.coalesce(F.length("customer_name") > NAME_MAX_LENGTH, F.lit(False))),
        Rule("product_name length <= 255", ("product_name",),
             F.coalesce(F.length("product_name") > NAME_MAX_LENGTH, F.lit(False))),
        Rule("price fits decimal(10,2)", ("price",),
             F.coalesce(F.round(F.abs(price), 2) > DECIMAL_10_2_MAX, F.lit(False))),
    ]


def with_order_key(df: DataFrame, order_id: Column) -> DataFrame:
    """Adds the ``_order_id`` key the uniqueness rule groups on."""
    if "order_id" not in df.columns:
        return df
    return df.withColumn("_order_id", order_id)


def upload_row_rules() -> list[Rule]:
    """Declared expectations for raw upload rows, conformed inline."""
    order_id = text_to_int(F.col("order_id"))
    quantity = text_to_int(F.col("quantity"))
    price = text_to_double(F.col("price"))
    raw_date = F.col("order_date")
    return [
        Rule("price > 0", ("price",), _price_positive(price)),
        Rule("quantity > 0", ("quantity",), _quantity_positive(quantity)),
        Rule("order_id is not null", ("order_id",), order_id.isNull()),
        Rule("timestamp format valid", ("order_date",),
             raw_date.isNotNull() & text_to_utc_timestamp(raw_date).isNull()),
    ]


def upload_constraint_rules() -> list[Rule]:
    """The source table's declared constraints, applied to conformed upload text."""
    return _constraint_rules(text_to_int(F.col("order_id")), text_to_int(F.col("quantity")),
                           text_to_double(F.col("price")))


def upload_report(uploads: DataFrame, rules: list[Rule] | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Quality report over raw uploads (every row rule, then the source constraints), per group of ``by``."""
    rules = rules if rules is not None else upload_row_rules() + upload_constraint_rules()
    return quality_report(with_order_key(uploads, text_to_int(F.col("order_id"))), rules, by)


def silver_rules() -> list[Rule]:
    """The order-row rules on typed silver columns.  A typed timestamp always
    parses, so its format rule counts nothing."""
    order_id, quantity, price = F.col("order_id"), F.col("quantity"), F.col("price")
    return [
        Rule("price > 0", ("price",), _price_positive(price)),
        Rule("quantity > 0", ("quantity",), _quantity_positive(quantity)),
        Rule("order_id is not null", ("order_id",), order_id.isNull()),
        Rule("timestamp format valid", ("order_date",), F.lit(False)),
    ] + _constraint_rules(order_id, quantity, price)


def silver_report(silver: DataFrame) -> DataFrame:
    """Quality report over typed silver rows, uniqueness of order_id included."""
    return quality_report(with_order_key(silver, F.col("order_id")), silver_rules())


# Gold checks: required columns, no missing total_quantity, avg_price in range.
GOLD_REQUIRED_COLUMNS = ("product_name", "total_quantity", "avg_price")
GOLD_PRICE_RANGE = (0, 100000)


def gold_checks(gold: DataFrame) -> DataFrame:
    """``(check_name, status, violations, message)`` for the three gold checks.

    The schema check needs no scan; the other two share one aggregate.  An
    empty gold passes all of them.
    """
    missing = [c for c in GOLD_REQUIRED_COLUMNS if c not in gold.columns]
    entries: list[tuple[str, Column, Column]] = []
    aggs = []
    schema_msg = ("All required columns are present." if not missing
                  else "Missing columns: [" + ", ".join(f"'{c}'" for c in missing) + "]")
    entries.append(("Schema Check", F.lit(len(missing)).cast("bigint"), F.lit(schema_msg)))
    if "total_quantity" in gold.columns:
        q = F.col("total_quantity")
        aggs.append(F.count_if(q.isNull() | F.isnan(q.cast("double"))).alias("null_v"))
        v = F.col("null_v")
        entries.append(("Null Check", v, F.when(v == 0, F.lit("No empty values (NULL)."))
                        .otherwise(F.lit("NULL values detected in total_quantity column."))))
    if "avg_price" in gold.columns:
        p = F.col("avg_price").cast("double")
        lo, hi = GOLD_PRICE_RANGE
        aggs.append(F.count_if(~F.coalesce(p.between(lo, hi) & ~F.isnan(p), F.lit(False))).alias("range_v"))
        v = F.col("range_v")
        entries.append(("Price Range Check", v, F.when(v == 0, F.lit("All prices in valid range."))
                        .otherwise(F.format_string("Found %d invalid prices!", v))))
    base = gold.agg(*aggs) if aggs else gold.sparkSession.range(1).select()
    rows = F.array(*[F.struct(F.lit(name).alias("check_name"), v.cast("bigint").alias("violations"),
                              m.alias("message")) for name, v, m in entries])
    return (base.select(F.inline(rows))
            .select("check_name", _status(F.col("violations")).alias("status"),
                    "violations", "message"))


__all__ = ["Rule", "QualityGateError", "quality_report", "quality_gate", "save_report",
           "upload_report", "silver_report", "gold_checks", "upload_row_rules",
           "upload_constraint_rules", "silver_rules"]
