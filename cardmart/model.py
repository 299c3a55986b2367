"""Table names, schemas and constants for the card data model.

Tables and columns keep the Spanish names under which the statistics are published, so that
existing dashboards and SQL keep working. The README has a glossary.
"""

from pyspark.sql.types import DecimalType

MEASURE_TYPE = DecimalType(24, 2)
TOTAL_TYPE = DecimalType(38, 2)

RAW_LAYER = "datos_originales"
CURATED_LAYER = "datos_tarjetas"
REPORT_LAYER = "informes"

RAW_TABLE = "tarjetas_de_credito_y_debito"
FACT_TABLE = "fact_tarjetas_credito_debito"
DIM_INSTITUTION_TYPE = "dim_tipo_entidad"
DIM_INSTITUTION = "dim_nombre_entidad"
DIM_FRANCHISE = "dim_uca"
DIM_DESCRIPTION = "dim_descripcion"
DIM_METRIC = "dim_metrica"
DIM_DATE = "dim_fecha"
RISK_VIEW = "indice_de_riesgo"

# Alias that dashboards use to query the risk view.
RISK_VIEW_ALIAS = "IndiceDeRiesgo"

# Dimensions in the initial star schema that are dropped from the final one.
DIM_CONCEPT = "dim_concepto"
DIM_DETAILED_DESCRIPTION = "dim_descr_detallada"

DIMENSION_KEYS = {
    DIM_INSTITUTION_TYPE: "id_tipo_entidad",
    DIM_INSTITUTION: "id_nombre_identidad",
    DIM_FRANCHISE: "cod_uca",
    DIM_DESCRIPTION: "id_descripcion",
    DIM_METRIC: "id_tipo_metrica",
    DIM_DATE: "id_fecha",
    DIM_CONCEPT: "id_concepto",
    DIM_DETAILED_DESCRIPTION: "id_descr_detallada",
}

RAW_COLUMNS = {
    "tipoentidad": "bigint",
    "codigoentidad": "bigint",
    "nombreentidad": "string",
    "fechacorte": "date",
    "cod_uca": "bigint",
    "nombre_uca": "string",
    "subcuenta": "bigint",
    "descripcion": "string",
    "persona_natural": "string",
    "persona_juridica": "decimal(24,2)",
    "total_tarjetas": "decimal(24,2)",
}

FEED_COLUMNS = {
    "line_id": "bigint",
    "delivery_id": "bigint",
    "sent_at": "timestamp",
    **RAW_COLUMNS,
}

FACT_COLUMNS = {
    "id_tipo_entidad": "bigint",
    "cod_uca": "bigint",
    "persona_natural": "decimal(24,2)",
    "persona_juridica": "decimal(24,2)",
    "valor": "decimal(24,2)",
    "id_nombre_identidad": "bigint",
    "id_descripcion": "bigint",
    "id_tipo_metrica": "int",
    "id_fecha": "int",
}

DATE_COLUMNS = {
    "id_fecha": "int",
    "fecha_corte": "date",
    "dia_num": "int",
    "mes_num": "int",
    "año": "int",
    "dia_name": "string",
    "mes_name": "string",
    "final_mes": "boolean",
}

# A filing consists of all rows reported by one institution for one cut-off date.
RAW_FILING_KEY = ("nombreentidad", "fechacorte")
FACT_FILING_KEY = ("id_nombre_identidad", "id_fecha")
INSTITUTION_COLUMNS = ("id_nombre_identidad", "nombreentidad")

# Maximum string length that the published model allows for each raw column.
MAX_TEXT_LENGTHS = {"nombreentidad": 100, "nombre_uca": 50, "descripcion": 255}

# Metric types: name, unit and description.
MONEY = 1
COUNT = 2
METRIC_TYPES = {
    MONEY: (
        "Monto financiero",
        "Pesos (COP)",
        "Valores monetarios absolutos (Saldos, comisiones, tasas)",
    ),
    COUNT: (
        "Cantidad / Conteo",
        "Unidades",
        "Conteos físicos (Número de tarjetas, transacciones)",
    ),
}

# Institution types defined by the regulator.
BANK = 1
FINANCE_COMPANY = 4
COOPERATIVE = 32
PAYMENT_NETWORK = 118
INSTITUTION_TYPES = {
    BANK: "Bancos Comerciales",
    FINANCE_COMPANY: "Compañías de Financiamiento",
    COOPERATIVE: "Cooperativas Financieras",
    PAYMENT_NETWORK: "Redes de Procesamiento, Pagos y Servicios",
}

# Account codes and labels from the filing form.
CONCEPTS = {
    5: "Tarjetas vigentes a la fecha de corte",
    10: "Tarjetas vigentes durante el mes",
    15: "Tarjetas canceladas",
    20: "Tarjetas bloqueadas temporalmente",
    25: "Cantidad de transacciones por compras nacionales",
    30: "Cantidad de transacciones por avances nacionales / retiros débito",
    35: "Monto monetario por compras en el exterior / compras débito",
    40: "Monto monetario por avances en el exterior / retiros débito",
    45: "Monto monetario por compras crédito nacional",
    50: "Monto monetario por avances crédito nacional",
    55: "Monto monetario por compras en el exterior",
    60: "Tarifa de intercambio (TII) / Intereses corrientes",
    65: "Intereses de mora",
    70: "Comisiones interbancarias y otras tarifas",
    75: "Castigos de cartera - Capital",
    80: "Castigos de cartera - Conceptos diferentes a capital",
    85: "Saldo total de la cartera",
    90: "Cupo de crédito disponible",
    110: "Cantidad de tarjetas sin chip de seguridad",
    115: "Cantidad de tarjetas con tecnología sin contacto (Contactless)",
}

# Account codes for card or transaction counts. All others are monetary amounts.
COUNT_CODES = (5, 10, 15, 20, 25, 30, 110, 115)

# Default description keys for reports, taken from the stored star schema. A full rebuild assigns
# new surrogate keys, so pass those keys explicitly or filter by description text.
PORTFOLIO = 60
ARREARS = 19
PRINCIPAL_WRITE_OFFS = 20
OTHER_WRITE_OFFS = 22
UNUSED_CREDIT = 54
ACTIVE_CARDS = 7
CANCELLED_CARDS = 12
PURCHASE_COUNT = 33
PURCHASE_AMOUNT = 41

# A filing is due this many days after its cut-off date.
DUE_DAYS = 30

# Default cut-off date and institution for audits.
AUDIT_DATE = 20260712
AUDIT_INSTITUTION = 28


def to_ddl(column_types: dict[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
