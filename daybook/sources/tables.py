"""The input tables and their schemas."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from daybook.folders import FileSystemClient
from daybook.session import configure

SCHEMAS = {
    "landed_files": """
        file_id bigint, source_name string, folder string, file_name string, arrived_at timestamp,
        payload binary""",
    "fills": """
        fill_id bigint, order_id bigint, account_number string, exchange_number string, omnibus_name string,
        route_name string, security_code bigint, side string, lots bigint, price decimal(18,6),
        trade_date date, executed_at timestamp, received_at timestamp, memo string""",
    "broker_trades": """
        trade_id bigint, broker_code string, business_date date, account_number string, security_code bigint,
        side string, lots bigint, price decimal(18,6), fill_id bigint, loaded_at timestamp""",
    "broker_positions": """
        position_id bigint, broker_code string, business_date date, account_number string,
        security_code bigint, side string, lots bigint, trade_price decimal(18,6),
        settlement_price decimal(18,6)""",
    "cash_balances": """
        balance_id bigint, account_number string, currency string, balance_date date, amount decimal(18,6),
        loaded_at timestamp""",
    "market_quotes": """
        quote_id bigint, ticker string, field_name string, field_value string, quoted_at timestamp""",
    "security_master": """
        security_code bigint, ticker string, product_code string, description string, currency string,
        point_value bigint, report_lots bigint, replaced_by bigint""",
    "security_prices": """
        security_code bigint, price_date date, rate decimal(18,6), old_value decimal(18,6), cp_code string,
        spot_rate decimal(18,6)""",
    "known_routes": """
        account_number string, exchange_number string, omnibus_name string, route_name string,
        broker_code string""",
    "broker_map": "broker_name string, broker_code string",
    "product_map": "underlying_asset string, native_code string",
    "rate_benchmarks": "benchmark_id bigint, ticker string, currency string",
}


class TableFolder(Mapping[str, DataFrame]):
    """A mapping of input table names to DataFrames, each read from a `<name>.parquet` file or directory.

    Use `replaced` to override individual tables with DataFrames from other sources.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        replaced: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = configure(spark)
        self.path = str(path).rstrip("/")
        self.replaced = dict(replaced or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.replaced:
            return self.replaced[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def files(self, name: str) -> DataFrame:
        """List the table's files as (path, modified_at, byte_count) without reading their contents."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(f"{self.path}/{name}.parquet")
        return files_df.selectExpr(
            "path", "modificationTime AS modified_at", "length AS byte_count"
        )

    def stream(self, name: str, files_per_batch: int = 10_000) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        if FileSystemClient(self.spark, self.path).is_file(
            f"{self.path}/{name}.parquet"
        ):
            # The streaming file source requires a literal path to be a directory, but a glob can match a single file.
            return reader.parquet(f"{self.path}/{{{name}}}.parquet")
        return reader.parquet(f"{self.path}/{name}.parquet")
