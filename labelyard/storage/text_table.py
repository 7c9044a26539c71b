"""Label exports as delimited text that Hive reads natively, without Spark or a CSV SerDe."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from labelyard.functions.escapes import format_delimited_line
from labelyard.storage import files
from labelyard.storage.csv_export import LABEL_COLUMNS
from labelyard.storage.warehouse import Warehouse, sql_name, sql_text

# Configure Hive's text SerDe to unescape the output of `format_delimited_line`.
_SERDE = "org.apache.hadoop.hive.serde2.lazy.LazySimpleSerDe"
SERDE_PROPERTIES = {
    "field.delim": ",",
    "escape.delim": "\\",
    "serialization.escape.crlf": "true",
    "serialization.null.format": r"\N",
}


@dataclass(frozen=True)
class TextTable:
    """A Hive text table with three string columns. A `run_date` selects that date's subfolder."""

    table: str
    run_date: date | None = None

    @property
    def folder(self) -> str:
        """The data folder, relative to the warehouse root."""
        return f"{self.table}/{self.run_date:%Y%m%d}" if self.run_date else self.table

    def statements(self, warehouse: Warehouse) -> list[str]:
        """Return the HiveQL that creates the table if it doesn't exist and points it at `folder`."""
        name = warehouse.table_name(self.table)
        location = sql_text(warehouse.path(self.folder))
        columns = ", ".join(f"{sql_name(column)} STRING" for column in LABEL_COLUMNS)
        properties = ", ".join(
            " = ".join(map(sql_text, pair)) for pair in SERDE_PROPERTIES.items()
        )
        create_statement = (
            f"CREATE EXTERNAL TABLE IF NOT EXISTS {name} ({columns})\n"
            f"ROW FORMAT SERDE {sql_text(_SERDE)}\n"
            f"WITH SERDEPROPERTIES ({properties})\n"
            f"STORED AS TEXTFILE\nLOCATION {location}"
        )
        return [create_statement, f"ALTER TABLE {name} SET LOCATION {location}"]

    def publish(self, warehouse: Warehouse, labels: DataFrame) -> DataFrame:
        """Overwrite the data, write the DDL to `<table>.hql`, and return the stored lines."""
        lines = labels.select(format_delimited_line(*map(col, LABEL_COLUMNS)))
        with warehouse.switching(self.folder) as folder:
            lines.write.mode("overwrite").text(folder)

        statements = self.statements(warehouse)
        script = [
            f"CREATE DATABASE IF NOT EXISTS {sql_name(warehouse.database)}",
            *statements,
        ]
        ddl = "".join(f"{statement};\n" for statement in script)
        files.write_text_file(warehouse.spark, warehouse.path(f"{self.table}.hql"), ddl)
        if warehouse.has_hive_catalog:
            warehouse.define(self.table, *statements)
        stored_lines = warehouse.spark.read.text(
            warehouse.path(self.folder), lineSep="\n"
        )
        return stored_lines.select(
            lit(self.table).alias("table_name"), col("value").alias("line")
        )
