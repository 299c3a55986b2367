"""Build a star schema in resumable stages and publish it atomically."""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from cardmart import model
from cardmart.operators.columns import rename_columns
from cardmart.operators.compare import compute_group_fingerprints
from cardmart.operators.selection import union_with_source_label
from cardmart.plans.modelling import dimensions
from cardmart.plans.modelling.fact import final_fact, build_first_fact, load_exceptions
from cardmart.plans.modelling.star import Star
from cardmart.plans.modelling.validation import (
    require_complete_fact,
    require_valid_dimension_keys,
)
from cardmart.session import run_concurrently
from cardmart.sources.warehouse import Layers, Version, Warehouse

logger = logging.getLogger(__name__)

LOAD_EXCEPTIONS = "load_exceptions"

_BUILT_FROM = "built_from"


@dataclass(frozen=True)
class Download:
    """Inputs to a star schema build. Omitted lookup tables default to the standard ones.

    Institution and description surrogate keys start at 1. Set ``keys_from`` to reuse the keys of
    an earlier star schema, so saved reports and dashboards still reference the right rows.
    """

    raw: DataFrame
    institution_types: DataFrame | None = None
    concepts: DataFrame | None = None
    keys_from: Star | None = None

    def known(self, dimension: str) -> DataFrame | None:
        """Return the existing dimension rows whose keys must be preserved, if any."""
        return self.keys_from.table(dimension) if self.keys_from else None

    @cached_property
    def fingerprint(self) -> str:
        """Content fingerprint of the raw data and lookups, independent of location and layout."""
        return _fingerprint(
            raw=self.raw, types=self.institution_types, concepts=self.concepts
        )

    @cached_property
    def keys_fingerprint(self) -> str:
        """Content fingerprint of the dimensions whose keys must be preserved."""
        dimension_names = (model.DIM_INSTITUTION, model.DIM_DESCRIPTION)
        return _fingerprint(**{name: self.known(name) for name in dimension_names})


def _fingerprint(**tables: DataFrame | None) -> str:
    fingerprints = {
        name: compute_group_fingerprints(df)
        for name, df in tables.items()
        if df is not None
    }
    rows = (
        union_with_source_label(fingerprints, "table").collect() if fingerprints else []
    )
    return " ".join(
        sorted(f"{name}:{count}:{low}:{high}" for name, count, (low, high) in rows)
    )


def load_published_star(curated: Warehouse) -> Star | None:
    """Return the published final star schema, if any, so a new build can reuse its keys."""
    published = curated.current()
    required_dimensions = {model.DIM_INSTITUTION, model.DIM_DESCRIPTION}
    return (
        Star(published.read) if required_dimensions <= published.tables.keys() else None
    )


Stage = Callable[[Version, Download], None]


def write_first_dimensions(draft: Version, download: Download) -> None:
    """Write the five dimension tables of the first star schema."""
    raw, spark = download.raw, draft.spark
    institution_types = (
        download.institution_types or dimensions.standard_institution_types(spark)
    )

    def build_institutions() -> DataFrame:
        return dimensions.extract_institutions(
            raw, download.known(model.DIM_INSTITUTION)
        )

    def build_descriptions() -> DataFrame:
        descriptions = dimensions.extract_descriptions(
            raw, download.known(model.DIM_DESCRIPTION)
        )
        return rename_columns(descriptions, {"id_descripcion": "id_descr_detallada"})

    draft.save_all(
        {
            model.DIM_INSTITUTION: build_institutions,
            model.DIM_DETAILED_DESCRIPTION: build_descriptions,
            model.DIM_FRANCHISE: dimensions.extract_franchises(raw),
            model.DIM_INSTITUTION_TYPE: institution_types,
            model.DIM_CONCEPT: download.concepts or dimensions.standard_concepts(spark),
        }
    )


def write_first_fact(draft: Version, download: Download) -> None:
    """Write the fact table of the first star schema."""
    institutions = draft.read(model.DIM_INSTITUTION)
    descriptions = draft.read(model.DIM_DETAILED_DESCRIPTION)
    draft.save(
        model.FACT_TABLE,
        build_first_fact(download.raw, institutions, descriptions),
        "fecha_corte",
    )


def refactor_dimensions(draft: Version, download: Download) -> None:
    """Add the metric and date dimensions and drop concepts, which descriptions make redundant."""
    draft.drop(model.DIM_CONCEPT)
    draft.rename(model.DIM_DETAILED_DESCRIPTION, model.DIM_DESCRIPTION)
    column_mapping = {"id_descr_detallada": "id_descripcion"}
    draft.save_all(
        {
            model.DIM_DESCRIPTION: rename_columns(
                draft.read(model.DIM_DESCRIPTION), column_mapping
            ),
            model.DIM_METRIC: dimensions.metric_types(draft.spark),
            model.DIM_DATE: dimensions.extract_dates(download.raw, "fechacorte"),
        }
    )


def write_final_fact(draft: Version, download: Download) -> None:
    """Write the final fact table without persisting the intermediate first fact table."""
    institutions = draft.read(model.DIM_INSTITUTION)
    descriptions = draft.read(model.DIM_DESCRIPTION)
    fact = final_fact(download.raw, institutions, descriptions)
    # Partition and sort for data skipping: audits filter by date and measures by description.
    draft.save(
        model.FACT_TABLE, fact, partition_by="id_fecha", sort_by="id_descripcion"
    )


def validate(draft: Version, download: Download) -> None:
    """Raise unless dimension keys are valid and each raw row has a fact row linked to them."""
    run_concurrently(
        draft.spark,
        [
            lambda: require_valid_dimension_keys(draft),
            lambda: require_complete_fact(draft, download.raw),
        ],
    )


FIRST_STAR_STAGES = (write_first_dimensions, write_first_fact, validate)
FINAL_STAR_STAGES = (
    write_first_dimensions,
    refactor_dimensions,
    write_final_fact,
    validate,
)


def run_stages(
    curated: Warehouse,
    download: Download,
    stages: Sequence[Stage],
    build_id: str | None = None,
) -> Version:
    """Run the pending build stages in a staging area that is not visible to readers.

    A stage's tables and completion marker are committed atomically, so an interrupted stage's
    output is ignored and the stage is rerun. Completed stages are discarded if the inputs have
    changed. A build without a ``build_id`` cannot be resumed.
    """
    staging = curated.staging(build_id or uuid.uuid4().hex)
    if build_id:
        with staging.change() as draft:
            input_fingerprints = [download.fingerprint, download.keys_fingerprint]
            if draft.notes.get("inputs") != input_fingerprints:
                draft.tables, draft.notes = {}, {"inputs": input_fingerprints}
    for stage in stages:
        with staging.change() as draft:
            completed_stages = draft.notes.setdefault("finished", [])
            if stage.__name__ not in completed_stages:
                logger.info("building %s: %s", build_id or "a star", stage.__name__)
                stage(draft, download)
                completed_stages.append(stage.__name__)
    return staging.current()


def build_star(
    curated: Warehouse,
    download: Download,
    stages: Sequence[Stage] = FINAL_STAR_STAGES,
    build_id: str | None = None,
) -> Version:
    """Build and publish a star schema, replacing all tables of the previous one.

    Readers see the old version until the new one is complete and validated. Rerunning with the
    same ``build_id`` and input data resumes the build, or is a no-op if it is already published.
    If the input data has changed, the build restarts from the first stage.
    """
    current = curated.current()
    if (
        build_id
        and current.notes.get(_BUILT_FROM, {}).get(build_id) == download.fingerprint
    ):
        return current
    staged = run_stages(curated, download, stages, build_id)
    with curated.change() as published:
        replace_star(published, staged)
        if build_id:
            published.notes.setdefault(_BUILT_FROM, {})[build_id] = download.fingerprint
    return published


def replace_star(draft: Version, staged: Version) -> None:
    """Drop the draft's star schema and any stored risk view, then add the staged tables."""
    for name in {model.FACT_TABLE, model.RISK_VIEW, *model.DIMENSION_KEYS} & set(
        draft.tables
    ):
        draft.drop(name)
    draft.tables.update(staged.tables)


def build_mart(layers: Layers, download: Download, build_id: str | None = None) -> Star:
    """Publish the final star schema and report rows without a date or a parsable value."""
    published, _ = run_concurrently(
        layers.spark,
        [
            lambda: build_star(layers.curated, download, build_id=build_id),
            lambda: layers.reports.save(LOAD_EXCEPTIONS, load_exceptions(download.raw)),
        ],
    )
    return Star(published.read)
