"""Report unparseable cells, which cleaning silently converts to null."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, trim, when

from lakelens.customers.cleaning import USAGE_MEASURES
from lakelens.functions.cells import (
    is_calendar_month,
    month_label,
    sheet_date,
    whole_number,
    yes_or_no,
)
from lakelens.operators.joins import union_all


def _parse_calendar_month(cell: Column | str) -> Column:
    return when(is_calendar_month(month_label(cell)), month_label(cell))


# Parser for each typed column, keyed by sheet name.
CELL_PARSERS = {
    "usage_sheet": {
        "extract_date": _parse_calendar_month,
        **{
            name: partial(whole_number, data_type=data_type)
            for name, data_type in USAGE_MEASURES.items()
        },
    },
    "contract_sheet": {
        "contract_gb": partial(whole_number, data_type="int"),
        "contract_users": partial(whole_number, data_type="int"),
        "open_date": sheet_date,
        "contract_date": sheet_date,
    },
    "contact_sheet": {"is_current_contact": yes_or_no},
}


def find_unparseable_cells(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Count the non-blank cells that fail to parse, grouped by sheet, column and value."""

    def get_parse_failures(sheet: str) -> DataFrame:
        unparsed = [
            when(parse(name).isNull(), col(name)).alias(name)
            for name, parse in CELL_PARSERS[sheet].items()
        ]
        return (
            sheets[sheet]
            .select(lit(sheet).alias("sheet"), *unparsed)
            .melt("sheet", None, "column_name", "cell")
        )

    cells = union_all(map(get_parse_failures, sheets)).filter(trim("cell") != "")
    return cells.groupBy("sheet", "column_name", "cell").agg(count("*").alias("n_rows"))
