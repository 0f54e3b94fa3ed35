"""Log of rejected files, so that a bad file can be investigated without failing the job."""

from pyspark.sql import DataFrame

from daybook.sinks.warehouse import TableSpec, Warehouse


def rejected_files_table(job_name: str) -> TableSpec:
    """Return the table spec for a job's rejected files.

    An archive member or attachment is logged with its own name and the `file_id` of its container.
    """
    columns = "file_id bigint, source_name string, folder string, file_name string, business_date date"
    return TableSpec(
        f"rejected_files/{job_name}", f"{columns}, reason string", partition=None
    )


def record_rejects(warehouse: Warehouse, job_name: str, files_df: DataFrame) -> None:
    """Log the files with a non-null `reason`. Idempotent: rerunning the job adds no duplicates."""
    table = warehouse[rejected_files_table(job_name)]
    rejected_df = files_df.where("reason IS NOT NULL").selectExpr(*table.columns)
    table.append_new(
        table.clustered(rejected_df),
        rejected_df.select("file_id", "file_name", "reason"),
    )
