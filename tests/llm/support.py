"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardmart.llm.tables import SCHEMAS
from tests.support import get_physical_plan

SYLLABLES = "ta ne ri so lu ka mi po de an"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "no\u00a0break\u2003space \x1c\x85 stays",
    "ÀÉ Straße İstanbul ΟΔΟΣ 日本語 😀 e\u0301",
    "a\n\na\n \n \na\r\nb #*$%&|<>",
    "ab " * 30_000,
]


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions from a list of tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(3)


def document(doc_id, text, lang="en", source="web") -> tuple:
    """Build a row of the ``documents`` table."""
    return doc_id, text, lang, source, None if text is None else len(text)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples of :func:`document` arguments."""
    return table(spark, [document(*row) for row in rows], SCHEMAS["documents"])


def with_conflicting_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns whose names collide with those an operator uses."""
    return rows.withColumns(
        {name: lit("clash") for name in (*names, "_key", "_salt", "row")}
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, n_words: int, syllables: str = SYLLABLES) -> str:
    """Generate a text of random words with one to three syllables each."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def collect_by_id(rows: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    collected = rows.collect()
    rows_by_id = {row[0]: row for row in collected}
    assert len(rows_by_id) == len(collected)
    return rows_by_id


def runs_python(rows: DataFrame) -> bool:
    """Return whether the DataFrame's physical plan uses Python workers."""
    return bool(re.search("Python|InArrow|InPandas", get_physical_plan(rows)))


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its component, propagating labels until convergence."""
    components = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if components[src] != components[dst]:
                components[src] = components[dst] = min(
                    components[src], components[dst]
                )
                changed = True
    return components
