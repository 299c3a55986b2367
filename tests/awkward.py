"""A small dataset in which nearly every row is an edge case.

All names, amounts and malformed lines are synthetic. A third of the raw and fact rows are
duplicates of one row, so every aggregation and join is skewed by a hot key.
"""

import random
from datetime import UTC, date, datetime, timedelta

from tests.support import fact_row, feed_row, raw_row

NAMES = [
    "Banco Uno",
    "banco  uno ",
    "Banco Unó",
    "Banco Uno\u0301",
    'Caja "Dos", S.A.',
    "Línea\nrota\r\ny \\barra",
    "",
    " ",
    "～ tilde ancha",
    "\U0001f3e6 fuera del plano",
    "Largo " * 60,
    "Zeta",
    None,
]
DESCRIPTIONS = {
    60: "Saldo de cartera",
    19: "Mora sobre saldo",
    20: "Baja de cartera principal",
    22: "Baja de cartera accesorios",
    54: "Saldo de cupo",
    55: "Saldo de cupo",
    41: "Importe de compra local",
    7: "Plásticos activos",
    12: None,
}
DATES = [
    *(date(2025, month, 1) - timedelta(days=1) for month in (1, 2, 3, 4, 7)),
    date(2025, 3, 14),
    date(2024, 2, 29),
    date(2026, 7, 12),
    date(2027, 7, 3),
    date(2026, 5, 2),
    date(1500, 3, 1),
    date(9999, 12, 31),
    None,
]
DATE_KEYS = [
    *(
        20240131,
        20240229,
        20240331,
        20240915,
        20240930,
        20241231,
        20250131,
        20250228,
        20250314,
    ),
    *(20250331, 20250930, 20251231, 20260131, 20260430, 20260712, 20260712, 20260712),
    *(20250229, 20241301, 20250600, 2025131, 202501311, 0, -20250131, None),
]
FIGURES = [
    *(
        "100",
        "100",
        "101",
        "102",
        "103",
        "250.50",
        "5",
        "30",
        "0",
        "0",
        "-100",
        "0.01",
        None,
    ),
    *("1073741952", "1073741953", "-20025089982464", "1180591620717411303424"),
    *("1180591620717411303425", "12345678901234567.89"),
]
NUMBER_TEXTS = [
    *(
        "1.234,56",
        " 12,5 ",
        "-1.000,5",
        "1,239",
        "-0,005",
        "1234.56",
        "+7",
        ",5",
        "5,",
        "0",
    ),
    *(
        "",
        "N/A",
        "1,2,3",
        "1e3",
        "\t1",
        "1\n",
        "١٢",
        ",",
        "-",
        "9" * 26,
        "9" * 22 + ",995",
        None,
    ),
]
EXPORT_LINES = [
    '1,7,Banco Uno,31/01/2025,1,Sello A,85,Saldo de cartera,"1.000,5",40,100',
    "1,7,Banco Uno,31/01/2025,1,Sello A,65,Mora sobre saldo,N/A,,5.005",
    '"4",8,"Caja ""Dos"", S.A.","29/02/2024",2,"","75","Baja de cartera principal","","-1.","+.5"',
    "+1,-0, espacios ,31/01/2025,001,\\,85,Saldo de cartera, 1 ,0,0",
    "32,9,Sin riesgo,31/01/2025,1,Sello A,5,Plásticos activos,3,4,7",
    ",,,,,,,,,,",
    "",
    " ",
    '1,7,"Banco Uno,31/01/2025,1,Sello A,85,Saldo de cartera,1,40,100',
    '1,7,Banco "Uno",31/01/2025,1,Sello A,85,Saldo de cartera,1,40,100',
    '1,7,"Banco" Uno,31/01/2025,1,Sello A,85,Saldo de cartera,1,40,100',
    "1,7,Banco Uno,31/01/2025,1,Sello A,85,Saldo de cartera,1,40",
    "1,7,Banco Uno,31/01/2025,1,Sello A,85,Saldo de cartera,1,40,100,",
    "1.0,7,Banco Uno,31/02/2025,1,Sello A,85,Saldo de cartera,1,40,100",
    "1, 7,Banco Uno,31/01/2025,1,Sello A,85,Saldo de cartera,1,40,100",
    "1,9223372036854775808,Banco Uno,31/01/2025,1,Sello A,85,Saldo de cartera,1,40,100",
    "1,7,Banco Uno,31/02/2025,1,Sello A,85,Saldo de cartera,1,x,100",
    "1,7,Banco Uno,1/1/2025,1,Sello A,85,Saldo de cartera,1,40,100",
    "1,7,Banco Uno,31/01/2025 ,1,Sello A,85,Saldo de cartera,1,40,100",
    "1,7,Banco Uno,31/01/2025,1,Sello A,85,Saldo de cartera,1,4e1,100",
    f"1,7,Banco Uno,31/01/2025,1,Sello A,85,Saldo de cartera,1,40,{'9' * 22}.995",
]
HEADERS = [
    "TIPOENTIDAD,CODIGOENTIDAD",
    '"TIPOENTIDAD","CODIGOENTIDAD"',
    "\ufeffTIPOENTIDAD",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    raw_rows = [_random_raw_row(rng) for _ in range(600)]
    rename_chain = [
        raw_row(
            codigoentidad=100 + step + offset,
            nombreentidad=f"Cadena {step * 7 % 20:02d}",
        )
        for step in range(20)
        for offset in (0, 1)
    ]
    unchanged_rows = [
        row for row in raw_rows if row["fechacorte"] in (date(2024, 2, 29), None)
    ]
    return {
        "card_raw": raw_rows + rename_chain + [raw_row()] * 300,
        "card_raw_prior": [
            *unchanged_rows,
            *(
                row
                for row in raw_rows[:300]
                if row["fechacorte"] in DATES[:5] + DATES[7:10]
            ),
            *(
                _random_raw_row(rng, fechacorte=rng.choice(DATES[:3]))
                for _ in range(100)
            ),
            raw_row(fechacorte=date(2023, 12, 31)),
        ],
        "card_deliveries": _generate_feed_rows(rng),
        "card_fact": [_random_fact_row(rng) for _ in range(3000)]
        + [fact_row(id_fecha=20260712)] * 1500,
        "card_export_lines": _build_export_rows(),
        "dim_institution": [
            (1, NAMES[0]),
            (28, NAMES[4]),
            (-3, NAMES[5]),
            (4, None),
            (5, ""),
        ]
        + [(6, NAMES[0]), (9, " "), (40, None)],
        "dim_description": list(DESCRIPTIONS.items()),
        "dim_franchise": [
            (1, "Sello A"),
            (1, None),
            (3, "Más"),
            (3, "Mas"),
            (None, "Sin código"),
        ],
        "dim_institution_type": [(1, "Banca"), (4, None), (32, "Mutual")],
        "dim_concept": [
            (5, "Plásticos activos"),
            (85, "Deuda viva"),
            (65, "MORA SOBRE SALDO"),
        ],
    }


def _random_raw_row(rng: random.Random, **overrides) -> dict:
    values_by_column = {
        "tipoentidad": [1, 1, 4, 22, None],
        "codigoentidad": [7, None, None, *range(10, 90)],
        "nombreentidad": NAMES,
        "fechacorte": DATES,
        "cod_uca": [1, 1, 3, 8, None],
        "nombre_uca": ["Sello A", "Sello B", "ñ" * 50, "ñ" * 51, None],
        "subcuenta": [85, 85, 65, 75, 80, 5, 10, 95, None],
        "descripcion": [*DESCRIPTIONS.values(), "SALDO DE CARTERA ", ""],
        "persona_natural": NUMBER_TEXTS,
        "persona_juridica": FIGURES,
        "total_tarjetas": FIGURES,
    }
    return {
        column: rng.choice(values) for column, values in values_by_column.items()
    } | overrides


def _random_fact_row(rng: random.Random) -> dict:
    values_by_column = {
        "id_tipo_entidad": [1, 1, 1, 4, 32, 22, None],
        "cod_uca": [1, 1, 1, 3, 8, None],
        "persona_natural": FIGURES,
        "persona_juridica": FIGURES,
        "valor": FIGURES,
        "id_nombre_identidad": [1, 28, 28, -3, 4, 5, 6, 9, 77, None],
        "id_descripcion": [60, 60, 60, 19, *DESCRIPTIONS, 33, 99, None],
        "id_tipo_metrica": [1, 1, 2, 3],
        "id_fecha": DATE_KEYS,
    }
    return {column: rng.choice(values) for column, values in values_by_column.items()}


def _generate_feed_rows(rng: random.Random) -> list[dict]:
    lines = []
    for line_id in range(500):
        cutoff_date = rng.choice(
            [*DATES[1:4], date(2026, 7, 31), date(2026, 7, 1), None]
        )
        name = rng.choice([*NAMES, "Nueva", "Ágil"])
        values = _random_raw_row(rng, fechacorte=cutoff_date, nombreentidad=name)
        sent_at = datetime(2025, 2, 28, tzinfo=UTC) + timedelta(
            hours=rng.randrange(-2, 100)
        )
        lines.append(
            feed_row(line_id, rng.randrange(4), **values) | {"sent_at": sent_at}
        )
    return lines + lines[:50] + [lines[0]] * 250


def _build_export_rows() -> list[tuple]:
    lines = [
        (f"export {file_index}.csv", line_number, text)
        for file_index, header in enumerate(HEADERS)
        for line_number, text in enumerate(
            [header, *EXPORT_LINES[file_index:], EXPORT_LINES[0]], start=1
        )
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]
