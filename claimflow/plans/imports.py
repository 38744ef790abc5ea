"""Claims that arrive as text, with dates whose day and month order nobody declared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY_AND_MONTH = r"^\d{2}/\d{2}/\d{4}"
ORDERS = ("month first", "day first")


def iso_text(text: Column, order: str) -> Column:
    """``NN/NN/YYYY`` and what follows it as ISO text; null if the text has another form."""
    first, second = F.substring(text, 1, 2), F.substring(text, 4, 2)
    month, day = (first, second) if order == ORDERS[0] else (second, first)
    return F.when(text.rlike(DAY_AND_MONTH), F.concat(F.substring(text, 7, 4), F.lit("-"), month, F.lit("-"), day,
                                                      F.substring(text, 11, 100)))


def date_orders(rows: DataFrame, columns: dict[str, str]) -> dict[str, str]:
    """The order of day and month in each text column (name to type), by a vote over all its values.

    An order counts if every non-empty value is a real date in it; if both do,
    the month comes first.  A column without such an order raises an error.
    All columns are decided in one pass over the rows.
    """
    if not columns:
        return {}
    wrong = [F.count_if((F.col(c) != "") & iso_text(F.col(c), order).try_cast(kind).isNull()).alias(f"{c} {order}")
             for c, kind in columns.items() for order in ORDERS]
    misfits = rows.agg(*wrong).first()
    found = {c: next((order for order in ORDERS if not misfits[f"{c} {order}"]), None) for c in columns}
    for column, order in found.items():
        if order is None:
            counts = ", ".join(f"{misfits[f'{column} {o}']} values are no dates {o}" for o in ORDERS)
            raise ValueError(f"{column} has no single order of day and month: {counts}")
    return found


def typed_rows(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Text columns in the types of ``schema``; empty text is null, other text unchanged."""
    dated = {f.name: f.dataType.simpleString() for f in schema
             if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))}
    orders = date_orders(rows, dated)

    def typed(field: T.StructField) -> Column:
        text = F.nullif(F.col(field.name), F.lit(""))
        if field.name in orders:
            text = iso_text(text, orders[field.name])
        return text.cast(field.dataType).alias(field.name)

    return rows.select(*map(typed, schema))
