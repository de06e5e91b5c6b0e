"""Reading the raw tables and writing reports and models."""

from revlens.sources.tables import read_json_table, read_table, table_path, validate_columns
from revlens.sources.csv_reports import read_csv_report, write_csv_report
from revlens.sources.files import path_exists

__all__ = ["read_json_table", "read_table", "table_path", "validate_columns", "write_csv_report", "read_csv_report", "path_exists"]
