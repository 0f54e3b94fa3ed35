"""Generate small edge-case input tables with ties, duplicates, nulls and corrupt files. All data is synthetic.

Values are sampled from short lists to force key collisions and hit exact boundary values.
"""

import csv
import io
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from daybook.sources.tables import SCHEMAS
from tests.support.builders import (
    make_archive,
    make_arrow_table,
    make_landed_file,
    make_email,
    make_workbook,
)
from tests.support.plain_files import FILE_NAME_TEMPLATES, PASSWORD
from tests.support.plain_jobs import CLIENT_HEADERS, HEADERS

PARTS_PER_TABLE = 3

DAYS = [date(2024, 2, 27) + timedelta(n) for n in (0, 1, 2, 3, 4, 6, 9)]
TIMES = [
    time(0),
    time(0, 0, 0, 1),
    time(12),
    time(12),
    time(19),
    time(19, 0, 0, 1),
    time(23, 59, 59, 999999),
]
ACCOUNTS = ["001"] * 5 + ["1", "001 ", "", "005", "é", "\U0001f600", "\uffee", None]
ROUTES = ["East", "East", "east", "East ", "West", "Night", "", None]
OMNIBUSES = ["Omni", "Omni", "Omni, Seg. 2", "Other", None]
CODES = [1, 1, 1, 1, 2, 3, 4, 5, 99, None]
PRICES = [
    "100",
    "100",
    "100",
    "101",
    "101.000001",
    "99",
    "100.000001",
    "100.000003",
    "0",
    "-5",
    None,
]
CURRENCIES = ["USD", "EUR", "EUR", "JPY", "CNY", "CNH", "eur", "ZZZ", "", None]
PAIRS = "EURUSD EURUSD USDEUR USDJPY XAUUSD EURNOK JPYNOK NOKSEK SEKDKK DKKSEK KESUGX USDUSD usdjpy".split()
TICKERS = [
    *(f"{pair} Curncy" for pair in PAIRS),
    *["T1"] * 6,
    "T2",
    "T2",
    "T1 ",
    "B1",
    "B2",
    "B3",
    "B4",
]
FIELDS = ["PX_LAST"] * 8 + [
    "CRNCY",
    "CRNCY",
    "px_last",
    "ACCRUED_BASIS",
    "DAYS_ACC",
    "TKT_ACCRUED",
    "INT_ACC",
]
QUOTES = [
    *PRICES,
    "120",
    "120.000001",
    "1893.405",
    "0.125",
    "N.A.",
    "",
    "1e3",
    " 7",
    "7\n",
    "CNY",
    "CNY",
    "EUR",
    "USD",
]
DESCRIPTIONS = [
    "MAY 24 QME GOLD 2150C",
    "jan 95 QXA SOYBEAN OIL 12.5P",
    "DEC 68 QXA MINI GOLD 10C/20P",
    "Dec 69  QXA TIN",
    " SEP 24 QXA PLATINUM",
    "SEPT 24\tQXA INDEX 50+",
    "MAY 2024 Q \U0001f600é",
    "MAY 24",
    "OIL",
]
ASSETS = ["GOLD", "GOLD", "MINI GOLD", "SOYBEAN", "SOYBEAN OIL", "OIL", "oil", "TIN"]
ASSETS += ["50+", "Q", "\U0001f600é", "", None]
CELLS = [
    *[
        "B",
        " s ",
        "001",
        "7",
        "7",
        "-3",
        "0",
        "0.00",
        "12.5",
        "1,234.50",
        "1.1234567",
        "1234567890123",
        " 5",
        "USD",
    ],
    *[
        "",
        "NA",
        "#N/A N/A",
        "None",
        'say "hi"',
        '"',
        "two\nlines",
        "two\r\nlines",
        "a\\",
        "#1",
        "€é",
        "a,b",
        " ",
    ],
]


def write_edge_case_tables(folder: Path, seed: int) -> Path:
    """Write each input table as a directory of Parquet part files."""
    generator = _TableGenerator(seed)
    for name in SCHEMAS:
        rows = getattr(generator, name)()
        generator.shuffle(rows)
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(PARTS_PER_TABLE):
            part_table = make_arrow_table(name, rows[part::PARTS_PER_TABLE])
            pq.write_table(
                part_table, folder / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return folder


class _TableGenerator(Random):
    """Seeded row generator with one method per input table, looked up by table name."""

    def draw(self, count: int, id_column: str | None, **choices: list) -> list[dict]:
        rows = [
            {name: self.choice(values) for name, values in choices.items()}
            for _ in range(count)
        ]
        return (
            [{id_column: n, **row} for n, row in enumerate(rows, start=1)]
            if id_column
            else rows
        )

    def resent(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 4)

    def instants(self) -> list[datetime]:
        return [
            datetime.combine(day, time_of_day, UTC)
            for day in DAYS
            for time_of_day in TIMES
        ]

    def lines(self, count: int, id_column: str, **choices: list) -> list[dict]:
        trade_fields = {
            "side": [*"BBBBSSSS", "b", None],
            "lots": [1, 1, 1, 1, 2, 2, 3, 7, 0, -1, None],
        }
        return self.resent(
            self.draw(
                count,
                id_column,
                account_number=ACCOUNTS,
                security_code=CODES,
                **trade_fields,
                **choices,
            )
        )

    def routes(self) -> dict[str, list]:
        return {
            "exchange_number": ["03", "03", "3", None],
            "omnibus_name": OMNIBUSES,
            "route_name": ROUTES,
        }

    def fills(self) -> list[dict]:
        times = {"executed_at": self.instants(), "received_at": self.instants()}
        order_ids = [None] * 5000 + list(range(30_000))
        return self.lines(
            900,
            "fill_id",
            order_id=order_ids,
            price=PRICES,
            trade_date=DAYS,
            **times,
            **self.routes(),
        )

    def broker_trades(self) -> list[dict]:
        fill_ids = [*range(-5, 300), *[1] * 50, *[None] * 50]
        dates = {"business_date": DAYS, "loaded_at": self.instants()}
        return self.lines(
            900,
            "trade_id",
            broker_code=["A", "B"],
            price=PRICES,
            fill_id=fill_ids,
            **dates,
        )

    def broker_positions(self) -> list[dict]:
        prices = {
            "trade_price": PRICES,
            "settlement_price": ["100"] * 9 + ["101", None],
        }
        return self.lines(
            150,
            "position_id",
            business_date=[DAYS[1], DAYS[2], DAYS[4], DAYS[5]],
            **prices,
        )

    def cash_balances(self) -> list[dict]:
        dates = {
            "balance_date": [date(2024, 1, 30), *DAYS],
            "loaded_at": self.instants()[:3],
        }
        rows = self.draw(
            150,
            "balance_id",
            account_number=ACCOUNTS,
            currency=CURRENCIES,
            amount=PRICES,
            **dates,
        )
        return [
            *rows,
            {"balance_id": 0, "amount": None, "balance_date": date(2024, 3, 31)},
        ]

    def market_quotes(self) -> list[dict]:
        quotes = {
            "ticker": TICKERS,
            "field_name": FIELDS,
            "field_value": QUOTES,
            "quoted_at": self.instants(),
        }
        return self.resent(self.draw(1500, "quote_id", **quotes))

    def security_master(self) -> list[dict]:
        return self.draw(
            60,
            "security_code",
            ticker=["T1", "T1", "T1", "T2", "T9", None],
            product_code=["BON", "EQT", "FUT", "FUT", "OPT", "bon", "BON ", None],
            description=[*DESCRIPTIONS, "", None],
            currency=CURRENCIES,
            point_value=[1, 50, 1000, None],
            report_lots=[0, 2, 3, 7, None],
            replaced_by=[*range(1, 64), None, None],
        )

    def security_prices(self) -> list[dict]:
        columns = {
            "old_value": PRICES,
            "cp_code": ["EOD", "", 'it\'s "é" ', None],
            "spot_rate": PRICES,
        }
        days = [DAYS[0] + timedelta(n) for n in range(-15, 12)]
        rates = ["100"] * 12 + ["101", "0", "-1", None]
        codes = [*range(1, 9), 99]
        return self.resent(
            self.draw(
                250, None, security_code=codes, price_date=days, rate=rates, **columns
            )
        )

    def known_routes(self) -> list[dict]:
        return self.resent(
            self.draw(
                300,
                None,
                account_number=ACCOUNTS,
                broker_code=["A", "B", None],
                **self.routes(),
            )
        )

    def broker_map(self) -> list[dict]:
        return self.resent(
            self.draw(
                12, None, broker_name=ROUTES + OMNIBUSES, broker_code=[*"ABCD", None]
            )
        )

    def product_map(self) -> list[dict]:
        codes = [*"ABC", None]
        return self.resent(
            [
                {"underlying_asset": asset, "native_code": self.choice(codes)}
                for asset in ASSETS
            ]
        )

    def rate_benchmarks(self) -> list[dict]:
        return self.draw(
            12,
            "benchmark_id",
            ticker=["B1", "B2", "B3", "B4", "B9", None],
            currency=CURRENCIES,
        )

    def landed_files(self) -> list[dict]:
        files = []
        for feed, template in FILE_NAME_TEMPLATES.items():
            for _ in range(200 if feed == "mailbox_messages" else 30):
                day = self.choice(DAYS[2:])
                folder = self.choice(["F1", "F.(2"])
                name = self.name(feed, template, day, folder)
                payload = self.payload(feed, day)
                arrived_at = datetime.combine(
                    day + timedelta(self.choice([0, 1, 1, 1, 2, 3])), time(9), UTC
                )
                metadata = {
                    "folder": folder,
                    "arrived_at": arrived_at - timedelta(seconds=self.choice([0, 1])),
                }
                name = self.choice(
                    [name] * 15
                    + [name + "\n", name.swapcase(), name.replace("03", "13")]
                )
                corrupt_payloads = [
                    None,
                    b"",
                    payload[:-9],
                    payload + b'\x81"',
                    b"\n",
                    b"\n",
                ]
                payload = self.choice([payload] * 20 + corrupt_payloads)
                files.append(
                    make_landed_file(feed.rsplit("_", 1)[0], name, payload, **metadata)
                )
        self.shuffle(files)
        return [{"file_id": n, **row} for n, row in enumerate(files)]

    def name(self, feed: str, template: str, day: date, folder: str) -> str:
        if feed.startswith("hazel"):
            return (
                self.client_name(template.strip("*").partition("*")[0], day)
                + template.rpartition("*")[2]
            )
        date_token = f"{day:%d.%m.%Y}" if feed.endswith("_log") else f"{day:%Y%m%d}"
        prefix = self.choice(
            [f"A1_{date_token}_", f"B2_{date_token}_20240101_", f"{date_token}9"]
        )
        return template.replace("*", prefix).format(
            date=date_token, folder=self.choice([folder] * 9 + ["F3"])
        )

    def client_name(self, stem: str, day: date) -> str:
        date_token = self.choice([f"{day:%d%m%y}"] * 3 + [f"1234567 {day:%d%m%Y}"])
        return (
            stem
            + date_token
            + self.choice(
                [" - AB1."] * 6
                + [" - Åb_2 - x.", "_AB1.", " A_C -MAIN.", " (GW) - MAIN."]
            )
        )

    def payload(self, feed: str, day: date) -> bytes:
        if feed in HEADERS:
            return self.csv(
                HEADERS[feed], "cp1252" if feed == "cedar_balances" else "utf-8"
            )
        builders = {
            "router_fills": self.router_file,
            "hazel_archives": lambda: self.trade_archive(day),
            "hazel_trades": lambda: self.csv(CLIENT_HEADERS["trade"]),
            "hazel_positions": lambda: self.csv(CLIENT_HEADERS["position"]),
            "hazel_statements": self.statement,
            "larch_balances": self.cash_workbook,
            "mailbox_messages": lambda: self.message(day),
        }
        return builders.get(feed, self.log)()

    def drifted(self, columns: list[str]) -> list[str]:
        variants = [
            self.sample(columns, len(columns)),
            columns[1:],
            columns[:-1],
            [*columns, "Extra"],
            [*columns, columns[0]],
        ]
        return self.choice(
            [columns] * 8 + variants + [[f" {name}." for name in columns]]
        )

    def csv(self, header: str, encoding: str = "utf-8") -> bytes:
        columns = self.drifted(header.split(","))
        field_counts = [len(columns)] * 20 + [0, 1, 3, len(columns) + 1]
        # Use a small pool of seeds so that different versions of a file share records.
        records = [
            Random(self.randrange(9)).choices(CELLS, k=self.choice(field_counts))
            for _ in range(self.randrange(6))
        ]
        return self.render([*self.choice([[], [], [[]]]), columns, *records], encoding)

    def render(self, records: list[list[str]], encoding: str = "utf-8") -> bytes:
        buffer = io.StringIO()
        line_end = self.choice(["\n", "\r\n"])
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(records)
        suffix = self.choice([""] * 8 + ['5" x 6",b', '"a"b"c",d', " ", '"open'])
        return (self.choice([""] * 5 + ["\ufeff"]) + buffer.getvalue() + suffix).encode(
            encoding, "ignore"
        )

    def router_file(self) -> bytes:
        routes = self.draw(
            self.randrange(12), None, account_number=[*ACCOUNTS, "NA"], **self.routes()
        )
        field_counts = [0, 4] * 20 + [5]
        return self.render(
            [
                [
                    "E1",
                    *route.values(),
                    *self.choices(CELLS, k=self.choice(field_counts)),
                ]
                for route in routes
            ]
        )

    def trade_archive(self, day: date) -> bytes:
        specs = self.choices(
            [
                ("Newtrades_", "trade"),
                ("../Openpositions_", "position"),
                ("readme", "trade"),
            ],
            k=3,
        )
        members = [
            (self.client_name(stem, day), self.csv(CLIENT_HEADERS[kind]))
            for stem, kind in specs
        ]
        return make_archive(
            [("folder/", b""), *members],
            self.choice([PASSWORD] * 5 + [None, "made-up-other"]),
        )

    def cells(self, count: int, blanks: int = 0) -> list:
        texts = [cell for cell in CELLS if "\r" not in cell] if blanks else CELLS[:14]
        return self.choices([*texts, 0, 4, -2.5, *[None] * blanks], k=count)

    def statement(self) -> bytes:
        rows = [
            [
                self.choice(["007", 12, 12, "12a"]),
                self.choice([None] * 3 + ["NA", "note"]),
                description,
                *self.cells(3),
            ]
            for description in self.choices(DESCRIPTIONS, k=self.randrange(6))
        ]
        sheets = [
            (
                "Purchase & Sale",
                [["PURCHASE & SALE"], [], *rows, ["Total", *self.cells(5, blanks=9)]],
            ),
            (
                "Financial Summary",
                [self.cells(self.randrange(9), blanks=5) for _ in range(6)],
            ),
            ("Cover", [[None, " cover "]]),
        ]
        return make_workbook(
            dict(self.sample(sheets, self.choice([2, 3, 3]))),
            shared=self.random() < 0.5,
        )

    def cash_workbook(self) -> bytes:
        common_cols = ["Account No.", "Ccy", "Cash-Balance", "Net-Liq Value(USD)."]
        last_cols = ["Initial-Margin(USD)", "Swap-Points", "Notes"][
            : self.choice([1, 2, 2, 2, 3])
        ]
        rows = {
            col: [self.cells(self.randrange(7), blanks=5) for _ in range(4)]
            for col in last_cols
        }
        return make_workbook(
            {col: [self.drifted([*common_cols, col]), *rows[col]] for col in last_cols},
            self.random() < 0.5,
        )

    def message(self, day: date) -> bytes:
        def make_attachment() -> tuple[str, bytes]:
            account = self.choice(["A1", "A1", "", "é_BALANCE_x", "../a_1"])
            column_counts = {
                f"{account}_BALANCE": 4,
                f"Open_Position_{account}": 6,
                f"CloseOut_Trade_{account}": 6,
            }
            stem = self.choice(list(column_counts))
            extension = self.choice([".csv"] * 6 + [".CSV", ".csv.bak"])
            return f"{stem}_{day:%Y%m%d}{extension}", self.csv(
                ",".join("abcdef"[: column_counts[stem]])
            )

        senders = [
            '"Desk, Night" <STATEMENTS@MAPLE.EXAMPLE>',
            "x.reports@poplar.example.org",
            "reports@poplar.example",
        ]
        other_senders = ['"reports@poplar.example" <desk@other.example>', None]
        forwarded = make_email(self.choice(senders), make_attachment())
        return make_email(
            self.choice(senders * 2 + other_senders),
            make_attachment(),
            forwarded,
            make_attachment(),
        ).as_bytes()

    def log(self) -> bytes:
        tags = [
            "35=8",
            "35=8",
            "35=0",
            "17=E1",
            "17=E2",
            "17=a=b",
            "17=",
            "1=001",
            "1=",
            "55=Q",
            "54=1",
            "54=2",
        ]
        tags += ["135=8", "32=2", "32=2.5", "31=1.5", "31=x", "58=a\rb"]
        tags += [f"34={n}" for n in (-1, 0, 2, 3, "03", 7, 20, 1.5)]
        timestamps = ["20240301-12:00:00.123"] * 9
        timestamps += [
            "20240301-11:00:00.000",
            "20240230-12:00:00.000",
            "20240301-24:00:00.000",
        ]
        lines = [
            f"{self.choice(timestamps)} 8=FIX\x01"
            + "\x01".join(self.sample(tags, 9))
            + self.choice(["\x01"] * 9 + [""])
            for _ in range(self.randrange(12))
        ]
        raw_lines = [line.encode() for line in lines] + self.choices(
            [b"", b" idle ", b"\xff\xe2\x82", b"\r"], k=3
        )
        return self.choice([b"\n", b"\r\n"]).join(
            self.sample(raw_lines, len(raw_lines))
        )
