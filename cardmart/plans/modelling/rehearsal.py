"""Dry-run a build to report changes and data quality issues without publishing."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from cardmart import model
from cardmart.operators.compare import multiset_difference
from cardmart.operators.joins import find_unmatched_keys
from cardmart.operators.selection import union_all, filter_not_null
from cardmart.plans.modelling.build import (
    Download,
    refactor_dimensions,
    run_stages,
    write_first_dimensions,
)
from cardmart.plans.modelling.fact import final_fact, has_unparseable_number
from cardmart.plans.modelling.star import Star, denormalize_fact
from cardmart.plans.modelling.validation import find_dimension_key_violations
from cardmart.session import run_concurrently
from cardmart.sources.scratch import checkpoint
from cardmart.sources.warehouse import Layers

logger = logging.getLogger(__name__)

_SIDES = ("rebuilt", "published")


@dataclass(frozen=True)
class DryRunResult:
    """Dry run output: a count per check, row-level differences and key violations."""

    checks: DataFrame
    fact_differences: DataFrame
    date_differences: DataFrame
    key_violations: DataFrame


def rehearse(inputs: Download, published: Star) -> DryRunResult:
    """Build a star in scratch space and compare it with the published one, without publishing.

    The comparison reads every column of every rebuilt row, so all transformations are evaluated
    without writing the rebuilt fact. Violations are counted instead of raised.
    """
    raw, spark = inputs.raw, inputs.raw.sparkSession
    stages = (write_first_dimensions, refactor_dimensions)
    staged = run_stages(Layers(spark).curated, inputs, stages)
    fact = final_fact(
        raw, staged.read(model.DIM_INSTITUTION), staged.read(model.DIM_DESCRIPTION)
    )
    rebuilt = Star(lambda name: fact if name == model.FACT_TABLE else staged.read(name))

    fact_differences = multiset_difference(
        denormalize_fact(rebuilt), denormalize_fact(published), _SIDES
    )
    date_dimensions = [star.table(model.DIM_DATE) for star in (rebuilt, published)]
    date_differences, key_violations = run_concurrently(
        spark,
        [
            lambda: checkpoint(multiset_difference(*date_dimensions, _SIDES)),
            lambda: checkpoint(find_dimension_key_violations(staged)),
        ],
    )
    logger.info(
        "rehearsal: %d date rows differ, %d dimension keys are null or repeated",
        date_differences.count(),
        key_violations.count(),
    )
    checks = _count_findings(raw, rebuilt, fact_differences)
    return DryRunResult(checks, fact_differences, date_differences, key_violations)


def _count_findings(raw: DataFrame, rebuilt: Star, differences: DataFrame) -> DataFrame:
    # The institution type is loaded unchanged, so check the raw data to avoid rerunning lookups.
    raw_types = raw.select(col("tipoentidad").alias("id_tipo_entidad"))
    known_types = rebuilt.table(model.DIM_INSTITUTION_TYPE)
    unknown_types = find_unmatched_keys(raw_types, known_types, "id_tipo_entidad")
    franchises = filter_not_null(
        rebuilt.table(model.DIM_FRANCHISE), "cod_uca", "nombre_uca"
    )
    difference_counts = {
        f"only_{side}": F.sum(when(col("side") == side, col("surplus")))
        for side in _SIDES
    }
    return union_all(
        [
            _count_by_check(
                raw,
                raw_rows=count("*"),
                null_date=count_if(isnull("fechacorte")),
                null_institution=count_if(isnull("nombreentidad")),
                null_description=count_if(isnull("descripcion")),
                bad_number=count_if(has_unparseable_number()),
            ),
            _count_by_check(rebuilt.fact, fact_rows=count("*")),
            _count_by_check(unknown_types, unknown_type=F.sum("row_count")),
            _count_by_check(
                franchises.groupBy("cod_uca").count(),
                ambiguous_franchise=count_if(col("count") > 1),
            ),
            _count_by_check(differences, **difference_counts),
        ]
    )


def _count_by_check(rows: DataFrame, **checks: Column) -> DataFrame:
    counts = rows.agg(
        *(coalesce(expr, lit(0)).alias(name) for name, expr in checks.items())
    )
    return counts.unpivot([], list(checks), "check_name", "n")
