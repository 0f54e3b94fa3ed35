"""Feed catalogue: the file name pattern, date format and file format of each feed."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.dates import parse_date
from daybook.functions.filenames import day_first_date, year_first_date


class Format(Enum):
    CSV = "csv"
    ZIP = "zip"
    XLSX = "xlsx"
    LOG = "log"
    MAIL = "mail"


@dataclass(frozen=True)
class Dialect:
    """A feed's CSV options. The default is UTF-8 with a header and no extra fields."""

    windows_1252: bool = False
    headerless_width: int | None = None
    drops_surplus_fields: bool = False


@dataclass(frozen=True)
class Feed:
    """The definition of one type of delivered file.

    `template` must match the entire file name: `*` matches any text, `<F>` the drop folder and `<D>`
    the business date, in one of `date_formats`. If the date has no fixed position, `find_date`
    extracts it. `header` is the header line exactly as the source writes it.
    """

    name: str
    template: str
    format: Format = Format.CSV
    header: str = ""
    dialect: Dialect = Dialect()
    date_formats: tuple[str, ...] = ("yyyyMMdd",)
    find_date: Callable[[str], Column] | None = None
    excluded: tuple[str, ...] = ()

    @property
    def source(self) -> str:
        return self.name.rpartition("_")[0]

    @property
    def is_dated(self) -> bool:
        return self.find_date is not None or "<D>" in self.template

    def fits(self) -> Column:
        """Return whether a landed file matches this feed's source and name template. The date is not validated."""
        matches = F.equal_null("source_name", F.lit(self.source)) & F.rlike(
            "file_name", F.lit(self._pattern())
        )
        return (
            matches & F.equal_null("folder", self._part("<F>"))
            if "<F>" in self.template
            else matches
        )

    def business_date(self) -> Column:
        """Parse the business date from a matching file's name. Returns null if there is no valid date."""
        if self.find_date:
            return self.find_date("file_name")
        return (
            parse_date(self._part("<D>"), self.date_formats[0])
            if self.is_dated
            else F.lit(None).cast("date")
        )

    def _part(self, placeholder: str) -> Column:
        return F.regexp_extract("file_name", self._pattern(captured=placeholder), 1)

    def _pattern(self, captured: str | None = None) -> str:
        token_patterns = {
            "*": ".*",
            "<F>": ".*",
            "<D>": re.sub("[yMd]", "[0-9]", re.escape(self.date_formats[0])),
        }
        if captured:
            token_patterns[captured] = f"({token_patterns[captured]})"
        parts = (
            token_patterns.get(token, re.escape(token))
            for token in re.split(r"(\*|<F>|<D>)", self.template)
        )
        exclusions = "".join(
            f"(?!.*{re.escape(substring)})" for substring in self.excluded
        )
        return rf"(?s)\A{exclusions}{''.join(parts)}\z"


_TRADES_HEADER = "Account,Contract,BS,Lots,Price,Ccy,Memo"
_POSITIONS_HEADER = "Account,Contract,BS,Lots,Price,Ccy,PLAmt"
_BALANCES_HEADER = "Account,Ccy,Balance,PLAmt,Memo"
# File name substrings that identify hazel's files for the firm's own house accounts, which are not loaded.
_HOUSE_ACCOUNTS = ("A_C -MAIN", "(GW) - MAIN")
_HAZEL_OPTIONS = {
    "date_formats": ("ddMMyyyy", "ddMMyy"),
    "find_date": day_first_date,
    "excluded": _HOUSE_ACCOUNTS,
}

ROUTER_FILLS = Feed(
    "router_fills", "fill_<D>_2130_EOD.txt", dialect=Dialect(headerless_width=9)
)

ALDER_TRADES = Feed("alder_trades", "<D>_CoreTrades_<F>.csv", header=_TRADES_HEADER)
ALDER_POSITIONS = Feed(
    "alder_positions", "<D>_CorePosition_<F>.csv", header=_POSITIONS_HEADER
)
ALDER_BALANCES = Feed(
    "alder_balances", "<D>_CoreBalance_<F>.csv", header=_BALANCES_HEADER
)

BIRCH_TRADES = Feed(
    "birch_trades", "ST4_<D>.CSV", header="Account.,Contract,B/S,Lots,Price,.Ccy., Memo"
)
BIRCH_POSITIONS = Feed("birch_positions", "POS_<D>.CSV", header=_POSITIONS_HEADER)
BIRCH_BALANCES = Feed(
    "birch_balances",
    "MNY_<D>.CSV",
    header="Account.,.Ccy.,Balance,P&L Amt., Memo",
    dialect=Dialect(drops_surplus_fields=True),
)

CEDAR_TRADES = Feed("cedar_trades", "ST4F1_<D>.csv", header=_TRADES_HEADER)
CEDAR_POSITIONS = Feed("cedar_positions", "POSF1_<D>.csv", header=_POSITIONS_HEADER)
CEDAR_BALANCES = Feed(
    "cedar_balances",
    "MNYF1_<D>.csv",
    header=_BALANCES_HEADER,
    dialect=Dialect(windows_1252=True),
)

HAZEL_ARCHIVES = Feed("hazel_archives", "*TradeFile*", Format.ZIP, **_HAZEL_OPTIONS)
HAZEL_TRADES = Feed("hazel_trades", "*Newtrades_*", **_HAZEL_OPTIONS)
HAZEL_POSITIONS = Feed("hazel_positions", "*Openpositions_*", **_HAZEL_OPTIONS)
HAZEL_STATEMENTS = Feed(
    "hazel_statements", "*Daily Statement*xlsx", Format.XLSX, **_HAZEL_OPTIONS
)

LARCH_CLOSEOUTS = Feed(
    "larch_closeouts",
    "*PS.CSV",
    header="CLIENT CODE,EXCHANGE,CONTRACT,DEL.MONTH,C/P/F,STRIKE,CLOSEOUT LOT,"
    "LONG TRADE PRICE,SHORT TRADE PRICE,PL CCY,REALISED PL",
    find_date=year_first_date,
)
LARCH_POSITIONS = Feed(
    "larch_positions",
    "*OP.CSV",
    header="CLIENT CODE,EXCHANGE,CONTRACT,DEL.MONTH,C/P/F,B/S,LOT,"
    "TRADE PRICE,SETTLEMENT PRICE,UNREALISED P&L.",
    find_date=year_first_date,
)
LARCH_BALANCES = Feed("larch_balances", "<F>_CashBalance_<D>.xlsx", Format.XLSX)

GATE_A_LOG = Feed(
    "gate_a_log", "FixData_<D>.log", Format.LOG, date_formats=("dd.MM.yyyy",)
)
GATE_B_LOG = Feed(
    "gate_b_log", "FixData_<D>.log", Format.LOG, date_formats=("dd.MM.yyyy",)
)

MAILBOX_MESSAGES = Feed("mailbox_messages", "*.eml", Format.MAIL)

# Trades, positions and balances, in that order. Each feed delivers one file per drop folder per day.
ALDER_FEEDS = (ALDER_TRADES, ALDER_POSITIONS, ALDER_BALANCES)
BIRCH_FEEDS = (BIRCH_TRADES, BIRCH_POSITIONS, BIRCH_BALANCES)
CEDAR_FEEDS = (CEDAR_TRADES, CEDAR_POSITIONS, CEDAR_BALANCES)
DAILY_CSV_FEEDS = (*ALDER_FEEDS, *BIRCH_FEEDS, *CEDAR_FEEDS)
HAZEL_FEEDS = (HAZEL_ARCHIVES, HAZEL_TRADES, HAZEL_POSITIONS, HAZEL_STATEMENTS)
MULTIFILE_FEEDS = (LARCH_CLOSEOUTS, LARCH_POSITIONS)
GATEWAY_LOGS = (GATE_A_LOG, GATE_B_LOG)

# Order matters: a file name that matches several feeds is routed to the first match.
FEEDS = (
    ROUTER_FILLS,
    *DAILY_CSV_FEEDS,
    *HAZEL_FEEDS,
    *MULTIFILE_FEEDS,
    LARCH_BALANCES,
    *GATEWAY_LOGS,
    MAILBOX_MESSAGES,
)
