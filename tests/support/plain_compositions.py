"""Brute-force reference implementations of queries that depend on other queries, each named after its query.

Each takes the data directory and `get_rows`, which returns the expected rows of an upstream query as tuples.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from pathlib import Path
from tests.support.plain_files import number, read_table, text

Rows = Callable[[str], list[tuple]]
_ROUTE_KEY = ("account_number", "exchange_number", "omnibus_name", "route_name")


def store_daily_reconciliations(data: Path, get_rows: Rows) -> Iterator[tuple]:
    groups = defaultdict(list)
    for check, query in (
        ("trade_price", "reconcile_trade_prices"),
        ("open_position", "reconcile_open_positions"),
    ):
        for day, account, security, *_, status in get_rows(query):
            groups[check, day, status].append((security, account))
    for day, security, *_, status in get_rows("reconcile_settlement_prices"):
        groups["settlement_price", day, status].append((security, None))
    for key, members in groups.items():
        securities, accounts = map(set, zip(*members, strict=True))
        yield *key, len(members), len(securities), (
            None if key[0] == "settlement_price" else len(accounts)
        )


def _group_by_position(data: Path, table: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in {tuple(row.values()): row for row in read_table(data, table)}.values():
        if row["side"] in ("B", "S") and (row["lots"] or 0) > 0:
            groups[row["account_number"], row["security_code"]].append(row)
    return groups


def _signed_lots(lines: list[dict]) -> float:
    return float(
        sum(line["lots"] if line["side"] == "B" else -line["lots"] for line in lines)
    )


def _weighted_mean_price(lines: list[dict]) -> float:
    return float(
        sum(line["lots"] * line["price"] for line in lines)
        / sum(line["lots"] for line in lines)
    )


def breaks_by_broker(data: Path, get_rows: Rows) -> Iterator[tuple]:
    fills, trades, positions = (
        _group_by_position(data, name)
        for name in ("fills", "broker_trades", "broker_positions")
    )
    codes = defaultdict(set)
    for *lookup_key, code in (
        row.values()
        for table in ("known_routes", "broker_map")
        for row in read_table(data, table)
    ):
        if None not in (*lookup_key, code):
            codes[tuple(lookup_key)].add(code)

    def attribute_break(
        check: str,
        key: tuple,
        status: str,
        book_value: object,
        lines: list,
        book_fills: list,
        aggregate: Callable,
    ) -> list:
        brokers = {line["broker_code"] for line in lines}
        broker_values = {
            code: aggregate([line for line in lines if line["broker_code"] == code])
            for code in brokers
        }
        if not lines:
            fill = max(
                book_fills, key=lambda fill: (fill["trade_date"], fill["fill_id"])
            )
            candidates = (
                codes[tuple(map(fill.get, _ROUTE_KEY))]
                or codes[fill["route_name"],]
                or codes[fill["omnibus_name"],]
            )
            broker_values = {min(candidates, default=None): None}
        book_value = None if book_value is None else float(book_value)
        breaks = [
            (check, key[0], code, *key[1:], status, book_value, value)
            for code, value in broker_values.items()
        ]
        return [] if status == "matched" else breaks

    for day, *position_key, book_value, _, _, status in get_rows(
        "reconciliation_report"
    ):
        lines = [
            line for line in trades[tuple(position_key)] if line["business_date"] == day
        ]
        book_fills = [
            fill for fill in fills[tuple(position_key)] if fill["trade_date"] == day
        ]
        yield from attribute_break(
            "lots",
            (day, *position_key, None),
            status,
            book_value,
            lines,
            book_fills,
            _signed_lots,
        )
    for day, *position_key, side, book_value, _, status in get_rows(
        "reconcile_trade_prices"
    ):
        lines, book_fills = (
            [
                row
                for row in table[tuple(position_key)]
                if (row[date_col], row["side"]) == (day, side)
                and row["price"] is not None
            ]
            for table, date_col in ((trades, "business_date"), (fills, "trade_date"))
        )
        yield from attribute_break(
            "trade_price",
            (day, *position_key, side),
            status,
            book_value,
            lines,
            book_fills,
            _weighted_mean_price,
        )
    for day, *position_key, book_value, _, _, status in get_rows(
        "reconcile_open_positions"
    ):
        lines = [
            line
            for line in positions[tuple(position_key)]
            if line["business_date"] == day
        ]
        book_fills = [
            fill for fill in fills[tuple(position_key)] if fill["trade_date"] <= day
        ]
        yield from attribute_break(
            "open_position",
            (day, *position_key, None),
            status,
            book_value,
            lines,
            book_fills,
            _signed_lots,
        )

    book_prices = defaultdict(set)
    broker_prices = defaultdict(lambda: defaultdict(set))
    for row in read_table(data, "security_prices"):
        book_prices[row["price_date"], row["security_code"]].add(row["rate"])
    for row in read_table(data, "broker_positions"):
        if row["settlement_price"] is not None:
            broker_prices[row["business_date"], row["security_code"]][
                row["broker_code"]
            ].add(row["settlement_price"])
    for day, security, _, max_book_price, _, _, status in get_rows(
        "reconcile_settlement_prices"
    ):
        for code, prices in broker_prices[day, security].items():
            if max_book_price is None or not prices <= book_prices[day, security]:
                book_value = None if max_book_price is None else float(max_book_price)
                yield "settlement_price", day, code, None, security, None, status, book_value, float(
                    max(prices)
                )
