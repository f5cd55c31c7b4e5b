"""Landing feeds: declared schemas, reading and schema validation.

Two landing feeds of paid public assignments arrive with their source column
names. Feed A holds collaboration assignments, feed B conferred assignments.
Every column may be NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType, DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

_SIMPLE_TYPES = {"bigint": LongType(), "int": IntegerType(), "string": StringType(), "date": DateType(),
                 "timestamp": TimestampType(), "binary": BinaryType()}


def schema_of(ddl: str) -> StructType:
    """Build a StructType from ``name type, ...`` with simple type names (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, dtype = part.split()
        fields.append(StructField(name, _SIMPLE_TYPES[dtype], True))
    return StructType(fields)

SOURCE_A = "incarichi di collaborazione"
SOURCE_B = "incarichi conferiti"
SOURCE_ETL = "etl"

COLLAB_SCHEMA = schema_of(
    "id bigint, n_pg_atto bigint, anno_pg_atto int, oggetto string, classificazione_incarichi string, "
    "descrizione_classificazione_incarichi string, norma_o_titolo string, importo string, "
    "settore_dipartimento_area string, servizio string, uo string, dirigente string, responsabile string, "
    "ragione_sociale string, partita_iva string, codice_fiscale string, durata_dal date, durata_al date, "
    "curriculum_link string"
)

CONFERRED_SCHEMA = schema_of(
    "id bigint, n_pg_atto bigint, anno_pg_atto int, classificazione_incarico string, "
    "descrizione_incarico string, data_inizio_incarico date, data_fine_incarico date, "
    "durata_incarico string, compenso_previsto string, struttura_conferente string, "
    "responsabile_della_struttura_conferente string"
)


@dataclass(frozen=True)
class FeedSpec:
    """How one landing feed maps onto the shared staging columns."""

    table: str
    source_system: str
    schema: StructType
    columns: dict  # staging column -> landing column

    @property
    def amount(self) -> str:
        return self.columns["amount"]

    @property
    def manager(self) -> str:
        return self.columns["manager"]

    @property
    def start_date(self) -> str:
        return self.columns["start_date"]

    @property
    def end_date(self) -> str:
        return self.columns["end_date"]

    @property
    def unit(self) -> str:
        return self.columns["unit"]


FEED_A = FeedSpec(
    table="collab_assignments",
    source_system=SOURCE_A,
    schema=COLLAB_SCHEMA,
    columns={
        "id": "id", "act_number": "n_pg_atto", "act_year": "anno_pg_atto", "act_subject": "oggetto",
        "class_code": "classificazione_incarichi",
        "class_description": "descrizione_classificazione_incarichi", "legal_basis": "norma_o_titolo",
        "amount": "importo", "unit": "settore_dipartimento_area", "manager": "responsabile",
        "contractor": "ragione_sociale", "vat_number": "partita_iva", "tax_code": "codice_fiscale",
        "start_date": "durata_dal", "end_date": "durata_al",
    },
)

FEED_B = FeedSpec(
    table="conferred_assignments",
    source_system=SOURCE_B,
    schema=CONFERRED_SCHEMA,
    columns={
        "id": "id", "act_number": "n_pg_atto", "act_year": "anno_pg_atto",
        "class_code": "classificazione_incarico", "amount": "compenso_previsto",
        "unit": "struttura_conferente", "manager": "responsabile_della_struttura_conferente",
        "start_date": "data_inizio_incarico", "end_date": "data_fine_incarico",
    },
)

FEEDS = (FEED_A, FEED_B)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_landing(spark: SparkSession, root: str, feed: FeedSpec, validate: bool = True) -> DataFrame:
    """Read a landing feed; with ``validate`` a feed whose columns or types do not
    match the declared schema is refused before any load step reads it."""
    df = read_table(spark, root, feed.table)
    if validate:
        problems = [r for r in compare_schema(feed.schema, df.schema) if r[3] in ("missing", "type_mismatch")]
        if problems:
            raise SchemaMismatch(feed.table, problems)
    return df


class SchemaMismatch(ValueError):
    def __init__(self, table: str, problems: list):
        self.table = table
        self.problems = problems
        super().__init__(f"landing table {table} does not match its declared schema: {problems}")


def compare_schema(declared: StructType, found: StructType) -> list[tuple]:
    """Rows (column_name, expected_type, found_type, status) for every declared or present column."""
    want = {f.name: f.dataType.simpleString() for f in declared.fields}
    have = {f.name: f.dataType.simpleString() for f in found.fields}
    rows = []
    for name in [f.name for f in declared.fields] + [f.name for f in found.fields if f.name not in want]:
        exp, got = want.get(name), have.get(name)
        if got is None:
            status = "missing"
        elif exp is None:
            status = "unexpected"
        elif exp == got:
            status = "ok"
        else:
            status = "type_mismatch"
        rows.append((name, exp, got, status))
    return rows


def landing_schema_report(spark: SparkSession, root: str) -> DataFrame:
    """Schema check of both feeds: one row per feed and declared or present column."""
    rows = []
    for feed in FEEDS:
        found = read_table(spark, root, feed.table).schema
        rows += [(feed.source_system, *r) for r in compare_schema(feed.schema, found)]
    return spark.createDataFrame(
        rows, "source_system string, column_name string, expected_type string, found_type string, status string")

