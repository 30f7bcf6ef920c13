"""Loading text exports cell by cell: what can't be converted becomes null and is logged, and its record stays."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ByteType, DataType, DateType, DecimalType, IntegerType, LongType, ShortType, StringType, StructType

from martcraft.functions.columns import strict_date, strip_ws
from martcraft.sources import sinks

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
#: Digits of which any whole number fits the type.
_DIGITS = {ByteType: 2, ShortType: 4, IntegerType: 9, LongType: 18}


def _plain_number(kind: DataType) -> str | None:
    """The pattern of numbers that surely fit the type as they stand; nearly all cells match it and need no repair."""
    if type(kind) in _DIGITS:
        return rf"^-?[0-9]{{1,{_DIGITS[type(kind)]}}}\z"
    if isinstance(kind, DecimalType) and kind.precision > kind.scale:
        return rf"^-?[0-9]{{1,{kind.precision - kind.scale}}}(\.[0-9]{{0,{kind.scale}}})?\z"
    return None


def converted(text: Column, kind: DataType) -> tuple[Column, Column]:
    """The cell's value, and why it has none; both null for a null cell.

    Integers may stand between white space and lose a fraction toward zero.
    Dates are real ``yyyy-MM-dd`` dates, and empty text is no date at all.
    Patterns keep other text from the casts, because a cast that fails takes
    many times as long as one that succeeds.
    """
    if isinstance(kind, StringType):
        return text, F.lit(None).cast("string")
    if isinstance(kind, DateType):
        value = strict_date(text)
        return value, F.when(value.isNull() & (text != ""), "not_a_date")
    plain = strip_ws(text)
    value = plain.try_cast(kind)
    if kind.typeName().startswith("timestamp"):
        return value, F.when(value.isNull() & text.isNotNull(), "not_a_time")
    if type(kind) in _DIGITS:
        may_fit = rf"^[+-]?0*[0-9]{{1,{_DIGITS[type(kind)] + 1}}}(\.[0-9]*)?$"
        value = (F.when(plain.rlike(may_fit), F.regexp_replace(plain, r"\.[0-9]*$", "").try_cast(kind))
                 .when(plain.rlike(r"^[+-]?\.[0-9]+$"), F.lit(0).cast(kind)))
    if pattern := _plain_number(kind):
        value = F.when(text.rlike(pattern), text.try_cast(kind)).otherwise(value)
    return value, F.when(value.isNull() & text.isNotNull(), F.when(plain.rlike(_NUMBER), "out_of_range").otherwise("not_a_number"))


def repaired(export: DataFrame, schema: StructType) -> DataFrame:
    """The typed records of a text export; cells that can't be converted are null."""
    return export.select(*[converted(F.col(field.name), field.dataType)[0].cast(field.dataType).alias(field.name) for field in schema.fields])


def rejected(export: DataFrame, schema: StructType) -> DataFrame:
    """The cells of a text export that can't be converted: record_id (the first column), column_name, cell_text and reason.

    Reasons are worked out only for records with a cell that isn't a plain number or date.
    """
    cells = {field.name: converted(F.col(field.name), field.dataType) for field in schema.fields}
    odd = [~F.col(field.name).rlike(pattern) if (pattern := _plain_number(field.dataType)) else cells[field.name][1].isNotNull()
           for field in schema.fields]
    log = F.array_compact(F.array(*[
        F.when(reason.isNotNull(), F.struct(F.lit(name).alias("column_name"), F.col(name).alias("cell_text"), reason.alias("reason")))
        for name, (_, reason) in cells.items()]))
    record_id = cells[schema.fields[0].name][0].cast("bigint")
    return export.filter(reduce(or_, odd)).select(record_id.alias("record_id"), F.inline(log))


def load_repaired(exports: dict[str, DataFrame], schemas: dict[str, StructType], root: str, version: str) -> DataFrame:
    """Publish the typed tables with every record, and beside them the log ``rejected_cells``, which is returned.

    The log names a record by its first column and lists repeated records once.
    """
    tables = {name: repaired(export, schemas[name]) for name, export in exports.items()}
    logs = [rejected(export, schemas[name]).distinct().select(F.lit(name).alias("table_name"), "*") for name, export in exports.items()]
    path = sinks.publish_version(tables | {"rejected_cells": reduce(DataFrame.unionByName, logs)}, root, version)
    return next(iter(exports.values())).sparkSession.read.parquet(f"{path}/rejected_cells")
