"""Small edge-case tables with a hot key, duplicates, ties, and nulls in every column.

All data is synthetic, including the malformed files and messages.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta, timezone

from cartilha.sources.layouts import BRONZE_LAYOUTS
from tests.support import to_landing_lines, make_sheet_row

LARGE_ID_BASE = 2**53 + 1
MUNICIPALITIES = [LARGE_ID_BASE + code for code in range(90)] + [0, -7]
SCHOOLS = [LARGE_ID_BASE * 2 + code for code in range(300)]
STATES = [11, 12, 13, 14, 15, 16]
NAMES = [
    "São Tomé",
    "SÃO TOMÉ ",
    " sao tome",
    "D'Oeste",
    'Rio "Doce"; Sul',
    "a,b",
    "",
    "Ébano",
]
LABELS = [
    "PÚBLICA",
    "Publica",
    "rede pública",
    "ESTADUAL",
    "MUNICIPAL",
    "municipal",
    " MUNICIPAL",
]
EDGE_CASE_NUMBERS = [
    "-",
    "> 80",
    "1.234,5",
    "70%",
    "NaN",
    "6,45E1",
    " 71,9\t",
    "1e999",
    "1d",
    ",5",
    "7,",
]
EDGE_CASE_NUMBERS += [
    "",
    "69,999",
    "71,005",
    "-3",
    "100,1",
    "0x1A",
    "٣",
    "Infinity",
    "+70",
]
START = datetime(2026, 3, 2, 22, tzinfo=timezone.utc)


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def skewed(self, values: list, hot_probability: float = 1 / 3):
        return values[0] if self.chance(hot_probability) else self.pick(values)

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.random.choices(rows, k=len(rows) // 10)
        return self.random.sample(rows, len(rows))

    def cell(self, column: str, hot: float):
        if column == "co_municipio":
            return self.skewed(MUNICIPALITIES, hot)
        if column.startswith("tx_resposta"):
            length = self.skewed([4, 0, 2, 6], 0.7)
            return "".join(self.random.choices("AB.*é", [5, 4, 1, 1, 1], k=length))
        if column.startswith("pc_"):
            return self.pick(
                [0.0, 100.0, -0.1, 100.01, *[self.random.randrange(10000) / 100] * 20]
            )
        choices_by_prefix = {
            "id_aluno": [LARGE_ID_BASE] * 200 + list(range(400)),
            "nu_ano_avaliacao": [2025] * 6 + [2024],
            "nu_ano_censo": [2024] * 6 + [2023],
            "nu_posicao": [1, 2, 3, 4, 1, 2, 3, 4, 0, -1, 2**40],
            "co_uf": STATES,
            "co_entidade": [SCHOOLS[0]] * 150 + SCHOOLS,
            "co_item": range(14),
            "id_tipo_rede": [3, 3, 3, 3, 5, 5, 2, 9],
            "tp_dependencia": [3, 3, 3, 2, 1, 4, 9],
            "vl_peso": [1.0, 1.25, 2.5, 0.75, 1.0, 0.0, -1.0],
            "vl_": [
                650.0,
                825.0,
                *[self.random.randrange(600_000, 900_000) / 1000] * 6,
            ],
            "tx_gabarito": ["A", "B", "A", "B", "a", ".", ""],
            "sg_": ["AV", "av", "BQ", "É", ""],
            "no_": NAMES,
            "ds_": NAMES,
            "qt_": [0, -2, *range(1, 40)],
            "in_": [1] * 12 + [0] * 5 + [2],
            "": [1, 2, 3],
        }
        return self.pick(
            next(
                v
                for prefix, v in choices_by_prefix.items()
                if column.startswith(prefix)
            )
        )

    def extract(self, table: str, n_rows: int, hot: float = 1 / 3) -> list[dict]:
        def generate_row() -> dict:
            return {
                c: None if self.chance(0.05) else self.cell(c, hot)
                for c in BRONZE_LAYOUTS[table]
            }

        return self.with_repeats(
            [generate_row() for _ in range(n_rows)]
            + [dict.fromkeys(BRONZE_LAYOUTS[table])]
        )

    def code_text(self, code: int) -> str:
        edge_cases = [
            f" {code} ",
            f"0{code}",
            f"{code}.0",
            "s/ código",
            "",
            "9" * 20,
            "CÓDIGO UF",
        ]
        return self.pick(edge_cases) if self.chance(0.1) else str(code)

    def number_text(self) -> str:
        if self.chance(0.12):
            return self.pick(EDGE_CASE_NUMBERS)
        tenths = 700 if self.chance(0.25) else self.random.randrange(400, 950)
        return f"{tenths / 10:g}".replace(".", ",")

    def sheet(self, table: str, n_rows: int) -> list[dict]:
        def generate_row() -> dict:
            year = self.skewed(["2025", "ANO", "ano", ""], 0.85)
            cells = [year, self.code_text(self.pick(STATES)), self.cell("sg_uf", 0)]
            if table == "metas_municipios":
                cells.append(self.code_text(self.skewed(MUNICIPALITIES, 0.15)))
            label = (
                "MUNICIPAL"
                if table == "metas_municipios" and self.chance(0.8)
                else None
            )
            cells += [self.pick(NAMES), label or self.pick(LABELS)]
            cells += [self.number_text() for _ in range(10)] + [
                self.pick(["3", " 4", "Nível 2"])
            ]
            cells += [self.number_text()] * (len(BRONZE_LAYOUTS[table]) - len(cells))
            return make_sheet_row(
                *(None if self.chance(0.04) else cell for cell in cells)
            )

        return self.with_repeats([generate_row() for _ in range(n_rows)])

    def payload(self) -> bytes:
        utc_ts = START + timedelta(minutes=20 * self.random.randrange(-6, 12))
        local_ts = utc_ts.astimezone(timezone(timedelta(hours=-3, minutes=-30)))
        timestamps = [
            utc_ts.isoformat(),
            local_ts.isoformat(),
            f"{utc_ts:%Y-%m-%dT%H:%M:%S}",
        ]
        timestamps += [f"{utc_ts:%Y-%m-%dT%H:%M:%S}.000001Z", "1969-12-31T23:59:59Z"]
        event = {
            "event_id": self.pick(["a", "b", "", 7, False, "[x]"]),
            "event_type": self.skewed(
                ["atualizacao_meta", "atualizacao_indicador", "outro"]
            ),
            "event_ts": self.pick(timestamps),
            "co_municipio": self.pick([str, int, int])(
                self.skewed(MUNICIPALITIES[:12])
            ),
            "sg_uf": self.pick(["AV", "av", "{}"]),
            "no_municipio": self.pick([*NAMES, "😀\n"]),
            "fonte": self.pick(["portal", "revisão"]),
            "pc_alfabetizado": self.pick([70, 69.95, "71.5", 101.0, -1, 7e1]),
            "meta_2025": self.pick([70.0, 70.0, 100.5]),
            "gap_meta_2025": self.pick([0.0, -0.0, 1.5, -0.05]),
        }
        for key in list(event):
            if self.chance(0.04):
                del event[key]
            elif self.chance(0.04):
                event[key] = None
            elif self.chance(0.015):
                event[key] = self.pick(
                    [[1], {"fonte": 1}, "64,3", True, 1.5, "NaN", "2026-03-02"]
                )
        if self.chance(0.2):
            event[self.pick(["Fonte", "origem", ""])] = {
                "fonte": "x",
                "lotes": [1, None],
            }
        encoded = json.dumps(event, ensure_ascii=self.chance(0.3)).encode()
        malformed = [
            b"",
            encoded[:-3],
            encoded + b"x",
            encoded * 2,
            b"[%s]" % encoded,
            b"null",
            b"\xff" + encoded,
        ]
        return (
            self.pick([*malformed, b" %s\n" % encoded])
            if self.chance(0.15)
            else encoded
        )

    def messages(self, n_rows: int) -> list[dict]:
        payloads = self.with_repeats([self.payload() for _ in range(n_rows)])
        return self.with_repeats(
            [
                {
                    "message_id": f"{self.pick('mMé')}{index}",
                    "publish_ts": START + timedelta(hours=self.random.randrange(4)),
                    "payload": payload,
                    "attrs": self.pick([None, {"fonte": "portal"}, {"sg_uf": "AV"}]),
                }
                for index, payload in enumerate(payloads)
            ]
        )

    def csv_file(self, table: str, rows: list[dict], column_delta: int = 0) -> bytes:
        is_sheet = table.startswith("metas_")
        buffer = io.StringIO()
        line_ending = self.pick(["\n", "\r\n"])
        quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer,
            delimiter=";,"[is_sheet],
            lineterminator=line_ending,
            quoting=quoting,
        )
        for cells in [
            map(str.upper, BRONZE_LAYOUTS[table]),
            *(row.values() for row in rows),
        ]:
            writer.writerow(
                [*cells, "sobra"][: len(BRONZE_LAYOUTS[table]) + column_delta]
            )
            buffer.write(line_ending * self.chance(0.03))
        return buffer.getvalue().encode("utf-8-sig" if is_sheet else "latin-1")

    def landing_files(self, tables: dict[str, list[dict]]) -> dict[str, bytes]:
        files = {
            "censo_suplemento_tecnico/a.csv": b'A;B\n1;2\n1\n1;2;3\n"x;2\n1;"y""\n"x;y";2\n \n',
            "metas_municipios_variaveis/a.csv": 'CAMPO,"RÓTULO, %",CAMPO,\n1, 2 ,1.5,\n'.encode(),
            "metas_municipios/a.csv.bak": b"x\n1,2\n",
            "metas_municipios/b.CSV": b"x\n1,2\n",
            "metas_municipios/velhos/a.csv": b"x\n1,2\n",
            "solto.csv": b"\n\r\nx\n",
        }
        for table, rows in tables.items():
            revised = [
                (
                    row | {self.pick(list(row)): self.pick(["N/D", None])}
                    if self.chance(0.1)
                    else row
                )
                for row in rows[len(rows) // 8 :]
            ]
            for part, column_delta in enumerate([0, -1, 1]):
                content = self.csv_file(table, revised[part::3], column_delta)
                files[f"{table}/lote {part}.csv"] = content
            files[f"{table}/vazio.csv"] = self.csv_file(table, [])
        return files


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    tables = {
        "aeeb_ts_aluno": generator.extract("aeeb_ts_aluno", 700),
        "aeeb_ts_item": generator.extract("aeeb_ts_item", 30),
        "aeeb_ts_municipio": generator.extract("aeeb_ts_municipio", 190, hot=0.15),
        "aeeb_ts_estado": generator.extract("aeeb_ts_estado", 40),
        "censo_escola": generator.extract("censo_escola", 500),
        "metas_municipios": generator.sheet("metas_municipios", 150),
        "metas_ufs": generator.sheet("metas_ufs", 16),
    }
    lines = to_landing_lines(generator.landing_files(tables), first=-3, step=5)
    return tables | {
        "queue_messages": generator.messages(500),
        "landing_lines": generator.random.sample(lines, len(lines)),
    }
