"""Print command results or write them as CSV."""

from pyspark.sql import DataFrame

from holdlog.cli.command import option
from holdlog.storage.csv_files import write_csv_folder

OUTPUT_OPTIONS = (
    option("--output", "write all rows as CSV to this new folder"),
    option(
        "--rows",
        "without --output, how many rows to print (default: %(default)s)",
        type=int,
        default=50,
    ),
)


def output_result(df: DataFrame, output_dir: str | None, num_rows: int) -> None:
    if output_dir is None:
        df.show(num_rows, truncate=False)
    else:
        write_csv_folder(df, output_dir)
