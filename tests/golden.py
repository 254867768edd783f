"""A tiny hand-made mart input whose expected results were worked out by hand.

Four places, one company, two ships, one driver, four voyages, two fees,
three containers, and a feed file of four lines.  All names and values are
made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from quaymart.model import FEED_SCHEMA, SOURCE_SCHEMAS

D = dt.date

ERP_ROWS = {
    "localizacao": [(1, "Vigo", "Espanha"), (2, "figfoz", "Portugal"), (3, "Lisboa", "Portugal"),
                    (4, "Brest", "Franca")],
    "empresabarco": [(1, "Mar Alto", "Portugal", "geral@example.com")],
    "barco": [(1, "Aurora", Decimal("120.500"), "Portugal", "Carga", 500, 1),
              (2, "Boreal", None, "Espanha", "Tanque", None, 1)],
    "condutor": [(1, "Rui Lopes", 40, "Mestre")],
    "viagem": [(10, D(2024, 6, 25), D(2024, 6, 30), "Comercial", "concluida", 1, 1, 1, 2),
               (11, D(2024, 6, 29), D(2024, 7, 1), "Comercial", "concluida", 2, 1, 1, 2),
               (12, D(2024, 7, 2), D(2024, 7, 5), "Pesca", "cancelada", 1, 1, 4, 2),
               (13, D(2024, 7, 2), D(2024, 7, 6), "Comercial", "concluida", 1, 1, 1, 3)],
    "taxas": [(10, Decimal("100.00")), (10, Decimal("50.00"))],
    "contentores": [(1, 10, Decimal("10.00")), (2, 10, Decimal("20.00")), (3, 10, Decimal("30.00"))],
}

FEED_HEADER = ("nomecondutor;idadecondutor;sexo;certificacao;nomebarco;tipobarco;capacidadeteu;"
               "cidade_origem;pais_origem;cidade_destino;pais_destino;datapartida;datachegada;taxa;"
               "numerocontentares;peso")
FEED_LINES = [
    "Rui Lopes;40;M;Mestre;Aurora;Carga;500;Vigo;Espanha;FigueiraDaFoz;Portugal;28/06/2024;01/07/2024;1.234,50;4;12,5",
    "Rui Lopes;40;U;Mestre;Boreal;Tanque;;Vigo;Espanha;FigueiraDaFoz;Portugal;;2/1/2024;12.50;x;1.234,5",
    "Eva Reis;35;F;Piloto;Cisne;Carga;100;Cork;Irlanda;FigueiraDaFoz;Portugal;01/02/2024;31/02/2024;10,00;1;1",
    "Eva Reis;abc;F;Piloto;Cisne;Carga;100;Cork;Irlanda;figueiradafoz;Portugal;01/02/2024;03/02/2024;10,00;1;1",
]


def feed_rows(lines: list[str] = FEED_LINES, name: str = "viagens_a.csv") -> list[tuple]:
    header = FEED_HEADER.split(";")
    out = []
    for i, line in enumerate(lines):
        values = dict(zip(header, line.split(";")))
        out.append((name, i + 2, *[values.get(f.name) for f in FEED_SCHEMA.fields[2:]]))
    return out


def erp_frames(spark, overrides: dict[str, list[tuple]] | None = None) -> dict:
    rows = dict(ERP_ROWS)
    rows.update(overrides or {})
    return {name: spark.createDataFrame(data, SOURCE_SCHEMAS[name]) for name, data in rows.items()}


def feed_frame(spark, rows: list[tuple] | None = None):
    return spark.createDataFrame(feed_rows() if rows is None else rows, FEED_SCHEMA)
