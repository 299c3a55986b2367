"""Enforce referential integrity at publish time and repair fact-to-dimension foreign keys."""

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    format_string,
    isnotnull,
    lit,
    size,
    trim,
    try_add,
    when,
    zeroifnull,
)

from cardmart import model
from cardmart.functions.numbers import total
from cardmart.functions.risk import BY_DESCRIPTION_KEY, RiskAccounts
from cardmart.operators.columns import fill_defaults
from cardmart.operators.constraints import (
    count_foreign_key_violations,
    key_violations,
    require_empty,
)
from cardmart.operators.joins import lookup_join_all
from cardmart.operators.selection import (
    union_with_source_label,
    filter_by_values,
    filter_not_null,
)
from cardmart.plans.modelling.build import replace_star
from cardmart.plans.modelling.dimensions import metric_types
from cardmart.plans.modelling.star import (
    KEY_VALIDATORS,
    DIMENSION_LABEL_COLUMNS,
    Star,
    derive_date_dimension,
)
from cardmart.plans.risk.summaries import compute_risk_by_franchise
from cardmart.session import run_concurrently
from cardmart.sources.scratch import materialize
from cardmart.sources.tables import create_literal_table
from cardmart.sources.warehouse import Layers, Version, Warehouse

BROKEN_ROWS = "broken_fact_rows"

# Values of the `origin` column in a repaired dimension.
LISTED = "listed"
INFERRED = "inferred"
UNKNOWN = "unknown"
UNKNOWN_LABEL = "(desconocido)"
UNNAMED_LABEL = "(sin nombre: %d)"


@dataclass(frozen=True)
class PublishResult:
    """Result of an attempt to publish a star schema."""

    offered_rows: int
    broken_rows: int

    @property
    def published(self) -> bool:
        return self.broken_rows == 0


def flag_foreign_key_violations(star: Star) -> DataFrame:
    """Return the fact with a ``broken_links`` array naming each row's invalid non-null keys."""
    key_lookups = {
        key: dimension.select(key, lit(True).alias(f"{key}_listed")).distinct()
        for key, dimension in star.by_key(*DIMENSION_LABEL_COLUMNS).items()
    }
    is_valid = {key: isnotnull(f"{key}_listed") for key in key_lookups}
    is_valid |= {key: validator(col(key)) for key, validator in KEY_VALIDATORS.items()}
    invalid_keys = array(
        *(when(isnotnull(key) & ~valid, key) for key, valid in is_valid.items())
    )
    violations = array_compact(invalid_keys).alias("broken_links")
    return lookup_join_all(star.fact, key_lookups).select(
        *star.fact.columns, violations
    )


def publish_star_if_valid(
    layers: Layers, star: Star, accounts: RiskAccounts = BY_DESCRIPTION_KEY
) -> PublishResult:
    """Publish a star schema and its risk view as one version if no foreign key is violated.

    Invalid rows are saved as a report. If validation fails, readers keep the previous version.
    Validation runs on the staged copy to be published, so concurrent source changes are safe.
    """
    with layers.curated.staging(uuid.uuid4().hex).change() as staged:
        staged.save_all({name: star.table(name) for name in DIMENSION_LABEL_COLUMNS})
        _save_fact(staged, star.fact)
    staged_star = Star(staged.read)
    invalid_rows = flag_foreign_key_violations(staged_star).filter(
        size("broken_links") > 0
    )
    result = PublishResult(
        staged_star.fact.count(), layers.reports.save(BROKEN_ROWS, invalid_rows).count()
    )
    if result.published:
        with layers.curated.change() as draft:
            replace_star(draft, staged)
            draft.save(
                model.RISK_VIEW, compute_risk_by_franchise(staged_star, accounts)
            )
        # Any risk view in the reports layer is stale: it was built from the replaced star schema.
        with layers.reports.change() as reports:
            reports.tables.pop(model.RISK_VIEW, None)
    return result


def repair_foreign_keys(curated: Warehouse, star: Star) -> Star:
    """Publish a repaired star where each fact row matches one labelled member per dimension.

    Orphan keys become ``inferred`` members, and null keys map to a single ``unknown`` member.
    Duplicate dimension keys are deduplicated, keeping the first label in code point order.
    Each member's ``origin`` is persisted, so the repair is idempotent.
    """
    keys = list(star.by_key(*DIMENSION_LABEL_COLUMNS))
    used_keys = materialize(
        star.fact.unpivot([], keys, "key_column", "key_value").dropna().distinct()
    )
    with curated.change() as draft:
        unknown_keys = run_concurrently(
            draft.spark,
            [
                partial(_save_repaired_dimension, draft, name, star, used_keys)
                for name in DIMENSION_LABEL_COLUMNS
            ],
        )
        _save_fact(
            draft, fill_defaults(star.fact, dict(zip(keys, unknown_keys, strict=True)))
        )

        repaired = Star(draft.read)
        dimensions = repaired.by_key(*DIMENSION_LABEL_COLUMNS)
        violations = key_violations(
            {key: (table, key) for key, table in dimensions.items()}
        )
        require_empty(violations, "repaired keys are null or repeated")
        orphans = count_foreign_key_violations(repaired.fact, dimensions).filter(
            col("orphan_rows") > 0
        )
        require_empty(orphans, "repaired rows match no member")
    return repaired


def summarize_member_usage(repaired: Star) -> DataFrame:
    """Return the fact row count and total for each key column and member of a repaired star."""
    dimensions = repaired.by_key(*DIMENSION_LABEL_COLUMNS)
    join_keys = ["key_column", "key_value"]
    members = {
        key: table.select(col(key).alias("key_value"), "origin")
        for key, table in dimensions.items()
    }
    usage = (
        repaired.fact.unpivot(["valor"], list(dimensions), *join_keys)
        .groupBy(*join_keys)
        .agg(count("*").alias("fact_rows"), total("valor").alias("total_valor"))
    )
    member_usage = union_with_source_label(members, "key_column").join(
        usage, join_keys, "left"
    )
    return member_usage.select(
        "key_column",
        when(col("origin") != UNKNOWN, col("key_value")).alias("key_value"),
        "origin",
        zeroifnull("fact_rows").alias("fact_rows"),
        "total_valor",
    )


def _save_fact(draft: Version, fact: DataFrame) -> None:
    """Save the fact table along with its metric type and date dimensions."""
    draft.save(
        model.FACT_TABLE, fact, partition_by="id_fecha", sort_by="id_descripcion"
    )
    dates = derive_date_dimension(draft.read(model.FACT_TABLE))
    draft.save_all({model.DIM_METRIC: metric_types(draft.spark), model.DIM_DATE: dates})


def _save_repaired_dimension(
    draft: Version, name: str, star: Star, used: DataFrame
) -> int:
    """Save one repaired dimension and return the key of its unknown member."""
    key = model.DIMENSION_KEYS[name]
    label = DIMENSION_LABEL_COLUMNS[name]
    dimension = star.table(name)
    origin = col("origin") if "origin" in dimension.columns else lit(LISTED)
    members = materialize(
        filter_not_null(dimension, key)
        .groupBy(key)
        .agg(
            F.min(when(trim(label) != "", col(label))).alias(label),
            F.min(origin).alias("origin"),
        )
        .join(
            filter_by_values(used, key_column=key).select(col("key_value").alias(key)),
            key,
            "full",
        )
        .withColumn(label, coalesce(label, format_string(UNNAMED_LABEL, key)))
        .fillna({"origin": INFERRED})
    )
    # A new unknown member gets the largest unused value of key + 1 that does not overflow.
    unused_keys = members.select(try_add(key, lit(1)).alias(key)).join(
        members, key, "left_anti"
    )
    existing_unknown_key = F.max(when(col("origin") == UNKNOWN, col(key)))
    key_expr = coalesce(
        existing_unknown_key, unused_keys.agg(F.max(key)).scalar(), lit(0)
    )
    (unknown_key,) = members.agg(key_expr).first()
    row = (unknown_key, UNKNOWN_LABEL, UNKNOWN)
    unknown_member = create_literal_table(draft.spark, [row], dict(members.dtypes))
    draft.save(name, members.filter(col(key) != unknown_key).union(unknown_member))
    return unknown_key
