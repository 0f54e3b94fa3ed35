"""Brute-force reference implementations of the file queries. Each query's function has the same name as the query."""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from datetime import UTC, datetime, time, timedelta
from hashlib import sha256
from pathlib import Path

from tests.support import plain_files as files
from tests.support.plain_files import (
    read_deliveries,
    grouped,
    number,
    read_table,
    text,
    next_weekday,
    whole,
)

_HEADERS_BY_KIND = {
    "trades": "Account,Contract,BS,Lots,Price,Ccy,Memo",
    "positions": "Account,Contract,BS,Lots,Price,Ccy,PLAmt",
    "balances": "Account,Ccy,Balance,PLAmt,Memo",
}
_DAILY_HEADERS = {
    f"{source}_{kind}": header
    for source in ("alder", "birch", "cedar")
    for kind, header in _HEADERS_BY_KIND.items()
}
HEADERS = {
    **_DAILY_HEADERS,
    "birch_trades": "Account.,Contract,B/S,Lots,Price,.Ccy., Memo",
    "birch_balances": "Account.,.Ccy.,Balance,P&L Amt., Memo",
    "larch_closeouts": "CLIENT CODE,EXCHANGE,CONTRACT,DEL.MONTH,C/P/F,STRIKE,CLOSEOUT LOT,LONG TRADE PRICE,"
    "SHORT TRADE PRICE,PL CCY,REALISED PL",
    "larch_positions": "CLIENT CODE,EXCHANGE,CONTRACT,DEL.MONTH,C/P/F,B/S,LOT,TRADE PRICE,SETTLEMENT PRICE,"
    "UNREALISED P&L.",
}
CLIENT_HEADERS = {
    "trade": "Trade-Date,Contract,Buy/Sell,Lots,Trade Price.,Comm. & Fees",
    "position": "Trade-Date,Contract,Buy/Sell,Lots,Trade Price.,Sett. Price,Float P&L",
}
_LOG_FEEDS = ("gate_a_log", "gate_b_log")
_LARCH_FEEDS = ("larch_closeouts", "larch_positions")


def _clean_header(names: Iterable[str], noise: str = r"[\s.&/]") -> list[str]:
    return [re.sub(noise, "", name) for name in names]


def _matches_layout(names: list[str], layout: Iterable[str]) -> bool:
    return len(set(names)) == len(names) and set(names) <= set(layout)


def _select_by_name(
    names: list[str], record: list[str], columns: Iterable[str]
) -> list[str | None]:
    return [record[names.index(name)] if name in names else None for name in columns]


def _convert(values: Iterable[str | None], *converters: Callable) -> list:
    return [convert(value) for convert, value in zip(converters, values, strict=True)]


def _group_by_key(pairs: Iterable[tuple]) -> Iterable[tuple]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups.items()


def _sum_or_none(amounts: list) -> object:
    non_null = [amount for amount in amounts if amount is not None]
    return sum(non_null) if non_null else None


def daily_files(data: Path, source: str, last_only: bool = False) -> Iterator[tuple]:
    loads = {}
    for file in read_deliveries(
        data, *(f"{source}_{kind}" for kind in _HEADERS_BY_KIND)
    ):
        if table := file.table():
            names = (
                _clean_header(table[0])
                if file.feed in ("birch_trades", "birch_balances")
                else table[0]
            )
            if _matches_layout(names, _DAILY_HEADERS[file.feed].split(",")):
                loads[
                    file.file_id if source == "alder" and not last_only else file.key
                ] = (file, names, table[1])
    for file, names, records in loads.values():
        for record in records:
            values = _select_by_name(
                names,
                record,
                "Account Contract BS Lots Price Ccy Balance PLAmt Memo".split(),
            )
            yield file.feed, file.folder, file.day, *(
                map(text, values) if file.feed == "cedar_balances" else values
            )


def load_append_feeds(data: Path) -> Iterator[tuple]:
    return daily_files(data, "alder")


def load_cleaned_feeds(data: Path) -> Iterator[tuple]:
    return daily_files(data, "birch")


def load_replace_feeds(data: Path) -> Iterator[tuple]:
    return daily_files(data, "cedar")


def load_multifile_closeouts(data: Path) -> Iterator[tuple]:
    layout = HEADERS["larch_closeouts"].split(",")
    for file in read_deliveries(data, "larch_closeouts", current=True):
        names, records = file.table() or ([], [])
        for record in records if set(layout) <= set(names) else ():
            converters = (*[text] * 5, number, whole, grouped, grouped, text, grouped)
            client, *fields = _convert(
                _select_by_name(names, record, layout), *converters
            )
            yield file.day, f"{file.day:%Y%m%d}", client, None, *fields


def load_multifile_positions(data: Path) -> Iterator[tuple]:
    layout = _clean_header(HEADERS["larch_positions"].split(","))
    for file in read_deliveries(data, "larch_positions", current=True):
        header, records = file.table() or ([], [])
        names = _clean_header(header)
        for record in (
            records
            if _matches_layout(names, layout) and set(layout[-3:]) <= set(names)
            else ()
        ):
            yield file.day, *_convert(
                _select_by_name(names, record, layout),
                *[text] * 6,
                whole,
                *[grouped] * 3,
            )


def load_workbook_balances(data: Path, last_only: bool = False) -> Iterator[tuple]:
    layout = [
        "Account No",
        "Ccy",
        "CashBalance",
        "NetLiq Value",
        "InitialMargin",
        "SwapPoints",
    ]
    loads = {}
    for file in read_deliveries(data, "larch_balances"):
        grids = [grid for _, grid in files.parse_sheets(file.payload)[:2]]
        headers = [
            {
                n: name.strip(".").replace("-", "").replace("(USD)", "")
                for n, (name, _) in grid.get(1, {}).items()
            }
            for grid in grids
        ]
        if len(grids) == 2 and all(
            _matches_layout(list(header.values()), layout) for header in headers
        ):
            loads[file.key if last_only else file.file_id] = (file, grids, headers)
    for file, grids, headers in loads.values():
        for kind, grid, header in zip(("FUT", "FX"), grids, headers, strict=True):
            for cells in (cells for row, cells in grid.items() if row > 1):
                values = {header.get(n): value for n, (value, _) in cells.items()}
                yield file.folder, file.day, kind, *(
                    text(values.get(name)) for name in layout
                )


def _read_mailed_records(
    data: Path, expected_sender: str, pattern: str, width: int
) -> Iterator[tuple]:
    first_by_name = {}
    for message, _, sender, name, content in files.read_attachments(data):
        match = re.fullmatch(pattern + r"([0-9]{8})\.csv", name, re.DOTALL)
        day = match and files.to_date(match[2])
        if expected_sender in (sender or "") and day and day.weekday() < 5:
            if (
                next_weekday(day)
                <= message.arrived_at.date()
                < next_weekday(next_weekday(day))
            ):
                first_by_name.setdefault(
                    name, (match[1], day, replace(message, payload=content).table())
                )
    for holder, day, table in first_by_name.values():
        for record in table[1] if table and len(table[0]) == width else ():
            yield holder, day, *map(text, record)


def load_mailed_balances(data: Path) -> Iterator[tuple]:
    return _read_mailed_records(data, "statements@maple.example", "(.*)_BALANCE_", 4)


def load_mailed_positions(data: Path) -> Iterator[tuple]:
    for *leading_fields, pnl in _read_mailed_records(
        data, "reports@poplar.example", "Open_Position_(.*)_", 6
    ):
        yield "position", *leading_fields, None, None, pnl
    for *leading_fields, lots, long, short, pnl in _read_mailed_records(
        data, "reports@poplar.example", "CloseOut_Trade_(.*)_", 6
    ):
        yield "closeout", *leading_fields, None, lots, None, long, short, pnl


def bundle_client_records(data: Path) -> Iterator[tuple]:
    standalone_files = read_deliveries(
        data, "hazel_trades", "hazel_positions", current=True
    )
    files_by_key = {
        (file.folder, file.day, file.file_name): file for file in standalone_files
    }
    for archive in read_deliveries(data, "hazel_archives", current=True):
        for name, content in files.unzip(archive.payload) or ():
            files_by_key[archive.folder, archive.day, name] = replace(
                archive, payload=content
            )
    columns = (
        "TradeDate Contract BuySell Lots TradePrice CommFees SettPrice FloatPL".split()
    )
    for (_, day, name), file in files_by_key.items():
        kind = (
            "trade"
            if "Newtrades_" in name
            else "position" if "Openpositions_" in name else None
        )
        client = re.search(r"\s-\s(\w+)", name)
        header, records = file.table() or ([], [])
        names = _clean_header(header, r"[\s.&/-]")
        if (
            kind
            and client
            and _matches_layout(
                names, _clean_header(CLIENT_HEADERS[kind].split(","), r"[\s.&/-]")
            )
        ):
            for record in records:
                values = _select_by_name(names, record, columns)
                yield kind, day, client[1], *_convert(
                    values, *[text] * 3, whole, *[number] * 4
                )


def _statement_rows(data: Path, sheet: str) -> Iterator[tuple]:
    for file in read_deliveries(data, "hazel_statements", current=True):
        grid = dict(files.parse_sheets(file.payload)).get(sheet, {})
        yield file, [
            {n: value for n, (value, _) in cells.items() if text(value)}
            for cells in grid.values()
        ]


def statement_closeouts(data: Path) -> Iterator[tuple]:
    for file, rows in _statement_rows(data, "Purchase & Sale"):
        data_rows = [row for row in rows if re.fullmatch("[0-9]+", row.get(1, ""))]
        columns = sorted(set.intersection(*map(set, data_rows))) if data_rows else []
        for data_row in data_rows if len(columns) == 5 else ():
            values = _convert(
                (data_row[n] for n in columns), text, text, whole, text, number
            )
            if values[-1] != 0:
                yield file.day, f"{file.day:%d-%m-%Y}", *values


def statement_financial_summary(data: Path) -> Iterator[tuple]:
    for file, rows in _statement_rows(data, "Financial Summary"):
        for row in (row for row in rows if re.match("[0-9]", row.get(2, ""))):
            yield file.day, file.file_name, *_convert(
                map(row.get, range(1, 7)), *[text] * 4, number, number
            )


def _parse_contract_terms(description: str) -> tuple:
    words = re.split(r"\s", description)[:3]
    options = re.findall("([0-9]+)([PC])", description)
    try:
        month, year = description.split(" ")[:2]
        delivery_month = f"{datetime.strptime(f'{month}|{year}', '%b|%y'):%Y%m}"
    except ValueError:
        delivery_month = None
    market = words[2] if len(words) == 3 and all(words) else None
    return (
        market,
        options[-1][1] if options else "F",
        options[0][0] if options else "0",
        delivery_month,
    )


def contract_realised_pnl(data: Path) -> Iterator[tuple]:
    products = [tuple(row.values()) for row in read_table(data, "product_map")]
    for day, trade_date, _, description, _, _, pnl in statement_closeouts(data):
        for asset, code in products:
            if asset is not None and asset in description:
                yield day, trade_date, code, *_parse_contract_terms(description), pnl


def load_statement_bundle(data: Path) -> Iterator[tuple]:
    records = bundle_client_records(data)
    amounts = [
        ((f"{row[0]}s", row[1]), row[-3 if row[0] == "trade" else -1])
        for row in records
    ]
    targets = {"closeouts": statement_closeouts, "contract_pnl": contract_realised_pnl}
    for target, query in {**targets, "summary": statement_financial_summary}.items():
        amounts += [((target, row[0]), row[-1]) for row in query(data)]
    return (
        (*key, len(values), _sum_or_none(values))
        for key, values in _group_by_key(amounts)
    )


def unify_broker_trade_files(data: Path) -> Iterator[tuple]:
    for file in read_deliveries(
        data, "alder_trades", "birch_trades", "cedar_trades", current=True
    ):
        header, records = file.table() or ([], [])
        for record in records:
            fields = _select_by_name(
                _clean_header(header),
                record,
                "Account Contract BS Lots Price Ccy".split(),
            )
            account, contract, side, lots, price, currency = _convert(
                fields, text, text, str, whole, grouped, text
            )
            side = {"B": "B", "S": "S"}.get(side.strip(" ").upper())
            lots = lots if lots and lots > 0 else None
            trade = {
                "account": account,
                "contract": contract,
                "side": side,
                "lots": lots,
                "price": price,
            }
            status = next(
                (f"bad_{name}" for name, value in trade.items() if value is None), "ok"
            )
            yield file.source_name, file.folder, file.day, *trade.values(), currency, status


def consolidated_realised_pnl(data: Path) -> Iterator[tuple]:
    amounts = [
        ((currency, source, month), pnl)
        for broker, query in (
            ("hazel", statement_closeouts),
            ("larch", load_multifile_closeouts),
        )
        for day, *_, currency, pnl in query(data)
        for source in (broker, "all")
        for month in (f"{day:%Y%m}", "all")
        if currency is not None and pnl is not None
    ]
    for key, values in _group_by_key(amounts):
        yield *key, len(values), sum(v for v in values if v > 0), sum(
            v for v in values if v < 0
        ), sum(values)


def delivery_manifest(data: Path) -> Iterator[tuple]:
    for file in read_deliveries(data):
        size = None if file.payload is None else len(file.payload)
        yield file.file_id, file.feed, file.day, file.number, file.is_current, size


def loaded_file_summary(data: Path) -> Iterator[tuple]:
    for key, group in _group_by_key(
        ((f.feed, f.folder, f.day), f)
        for f in read_deliveries(data, *_LARCH_FEEDS, current=True)
    ):
        counts = {
            file.file_name: len(file.table()[1]) for file in group if file.table()
        }
        yield *key, len(counts), len(group) - len(counts), sum(
            counts.values()
        ), "<br>".join(sorted(counts))


def stale_deliveries(data: Path) -> Iterator[tuple]:
    dated_files = [
        file
        for file in read_deliveries(data, current=True)
        if file.day and file.payload
    ]
    for _, duplicates in _group_by_key(
        ((file.feed, file.folder, file.payload), file) for file in dated_files
    ):
        original_day, original_id = min((file.day, file.file_id) for file in duplicates)
        yield from (
            (f.file_id, f.feed, f.folder, f.day, original_id, original_day)
            for f in duplicates
            if f.day > original_day
        )


def redelivery_changes(data: Path) -> Iterator[tuple]:
    for _, versions in _group_by_key(
        (file.key, file) for file in read_deliveries(data, *HEADERS) if file.table()
    ):
        for previous, file in zip(versions, versions[1:], strict=False):
            old, new = (
                Counter(map(tuple, version.table()[1])) for version in (previous, file)
            )
            counts = (old & new).total(), (new - old).total(), (old - new).total()
            yield file.file_id, previous.file_id, file.feed, file.day, *counts


def header_drift_report(data: Path) -> Iterator[tuple]:
    headers = (
        ((f.feed, tuple(f.table()[0])), f.day)
        for f in read_deliveries(data, *HEADERS)
        if f.table()
    )
    for (feed, names), days in _group_by_key(headers):
        layout = tuple(HEADERS[feed].split(","))
        status = (
            "expected"
            if names == layout
            else "reordered" if sorted(names) == sorted(layout) else "changed"
        )
        differences = len(set(layout) - set(names)), len(set(names) - set(layout))
        yield feed, "|".join(names), len(days), min(days), max(
            days
        ), *differences, status


def infer_feed_column_types(data: Path) -> Iterator[tuple]:
    parsers = {
        "empty": lambda _: None,
        "integer": whole,
        "decimal": number,
        "grouped": grouped,
        "text": str,
    }
    columns = []
    for file in read_deliveries(data, *_LARCH_FEEDS, current=True):
        names, records = file.table() or ([], [])
        for name in set(names):
            values = [
                value
                for record in records
                if (value := text(record[names.index(name)]))
            ]
            inferred_type = next(
                type_name
                for type_name, parse in parsers.items()
                if all(parse(value) is not None for value in values)
            )
            columns.append(((file.feed, name, inferred_type), len(values)))
    return ((*key, len(counts), sum(counts)) for key, counts in _group_by_key(columns))


def quarantine_unreadable_files(data: Path) -> Iterator[tuple]:
    for file in read_deliveries(data):
        try:
            if not file.feed or not file.payload:
                raise files.UnreadableFileError("no_bytes" if file.feed else "unrouted")
            if file.feed in ("hazel_archives", "hazel_statements", "larch_balances"):
                if files.unzip(file.payload) is None:
                    raise files.UnreadableFileError("bad_container")
            elif file.feed not in (*_LOG_FEEDS, "mailbox_messages"):
                files.parse_csv(file.payload, file.feed)
        except files.UnreadableFileError as error:
            yield file.file_id, file.feed, file.file_name, str(error)


def missing_deliveries(data: Path) -> Iterator[tuple]:
    now = datetime(2024, 4, 6, 4, tzinfo=UTC)
    for (feed, folder), deliveries in _group_by_key(
        ((f.feed, f.folder), f)
        for f in read_deliveries(data, *_DAILY_HEADERS, "larch_balances")
    ):
        day = next_weekday(min(file.day for file in deliveries) - timedelta(1))
        while day <= max(file.day for file in deliveries):
            due = (
                (next_weekday(day), time(11))
                if feed == "larch_balances"
                else (day + timedelta(1), time(9))
            )
            deadline = datetime.combine(*due, UTC)
            first_arrival = min(
                (
                    f.arrived_at
                    for f in deliveries
                    if f.day == day and f.arrived_at <= now
                ),
                default=None,
            )
            if first_arrival:
                yield feed, folder, day, deadline, first_arrival, (
                    "on_time" if first_arrival < deadline else "late"
                )
            else:
                yield feed, folder, day, deadline, None, (
                    "pending" if now < deadline else "missing"
                )
            day = next_weekday(day)


def expand_trade_archives(data: Path) -> Iterator[tuple]:
    for file in read_deliveries(data, "hazel_archives"):
        for n, (name, content) in enumerate(files.unzip(file.payload) or (), start=1):
            yield file.file_id, n, name, len(content), sha256(content).hexdigest()


def read_workbook_cells(data: Path) -> Iterator[tuple]:
    for file in read_deliveries(data, "hazel_statements", "larch_balances"):
        for n, (name, grid) in enumerate(files.parse_sheets(file.payload), start=1):
            for row, cells in grid.items():
                yield from (
                    (file.file_id, n, row, column, name, *cell)
                    for column, cell in cells.items()
                )


def extract_mail_attachments(data: Path) -> Iterator[tuple]:
    for file, n, sender, name, content in files.read_attachments(data):
        yield file.file_id, n, sender, file.arrived_at, name, len(content), sha256(
            content
        ).hexdigest()


def read_headerless_fills(data: Path) -> Iterator[tuple]:
    for file in read_deliveries(data, "router_fills", current=True):
        for record in (file.table() or ([], []))[1]:
            yield file.folder, file.day, *map(text, record)


def discover_account_routes(data: Path) -> Iterator[tuple]:
    known_routes = {tuple(row.values())[:4] for row in read_table(data, "known_routes")}
    codes = dict(
        _group_by_key(
            row.values()
            for row in read_table(data, "broker_map")
            if row["broker_name"] is not None
        )
    )
    for day, routes in sorted(
        _group_by_key((row[1], row[3:7]) for row in read_headerless_fills(data))
    ):
        for route in {
            route for route in routes if None in route or route not in known_routes
        }:
            route_codes, fallback_codes = codes.get(route[3], [None]), codes.get(
                route[2], [None]
            )
            yield from {
                (day, *route, fallback if code is None else code)
                for code in route_codes
                for fallback in fallback_codes
            }
        known_routes.update(routes)


def consolidate_gateway_logs(data: Path) -> Iterator[tuple]:
    for file in read_deliveries(data, *_LOG_FEEDS, current=True):
        for n, line in enumerate(files.split_log_lines(file.payload), start=1):
            yield file.source_name, file.folder, file.day, n, f"{file.source_name}_{file.file_name}", line


def parse_gateway_executions(data: Path) -> Iterator[tuple]:
    for file in read_deliveries(data, *_LOG_FEEDS, current=True):
        reports = [
            (timestamp, tags)
            for timestamp, tags in files.parse_fix_messages(file.payload)
            if tags.get("35") == "8" and tags.get("17")
        ]
        for timestamp, tags in {
            tags["17"]: (timestamp, tags) for timestamp, tags in reversed(reports)
        }.values():
            side = {"1": "B", "2": "S"}.get(tags.get("54"))
            fields = (
                tags.get("1") or None,
                tags.get("55") or None,
                side,
                whole(tags.get("32")),
                number(tags.get("31")),
            )
            yield file.source_name, file.folder, file.day, tags[
                "17"
            ], timestamp, *fields


def gateway_sequence_gaps(data: Path) -> Iterator[tuple]:
    for file in read_deliveries(data, *_LOG_FEEDS, current=True):
        sequence_numbers = sorted(
            {
                0,
                *(
                    max(whole(tags.get("34")) or 0, 0)
                    for _, tags in files.parse_fix_messages(file.payload)
                ),
            }
        )
        for low, high in zip(sequence_numbers, sequence_numbers[1:], strict=False):
            if high > low + 1:
                yield file.source_name, file.folder, file.day, low + 1, high - 1


def stream_ingest_on_arrival(data: Path) -> Iterator[tuple]:
    for file in read_deliveries(data, *_DAILY_HEADERS):
        outcome = ("loaded", len(file.table()[1])) if file.table() else ("rejected", 0)
        yield file.file_id, file.feed, file.folder, file.day, *outcome


def stream_restate_late_deliveries(data: Path) -> Iterator[tuple]:
    amounts = (
        ((row[0], row[2], row[-2]), row[-1]) for row in load_multifile_closeouts(data)
    )
    return (
        (*key, len(values), _sum_or_none(values))
        for key, values in _group_by_key(amounts)
    )


def stream_first_attachments(data: Path) -> Iterator[tuple]:
    attachments = (
        ((sender, name), (file, content))
        for file, _, sender, name, content in files.read_attachments(data)
    )
    for (sender, name), copies in _group_by_key(attachments):
        if sender and (
            "statements@maple.example" in sender or "reports@poplar.example" in sender
        ):
            file, content = copies[0]
            yield sender, name, file.file_id, file.arrived_at, sha256(
                content
            ).hexdigest(), len(copies)
