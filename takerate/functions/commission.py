"""Column expressions for marketplace commission rates and amounts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class OperationTypes:
    """How ``supplier_oper_name`` spells the three kinds of line that carry commission."""

    sale: str = "Продажа"
    sale_return: str = "Возврат"
    logistics: str = "Логистика"

    @property
    def sales(self) -> tuple[str, ...]:
        return (self.sale,)

    @property
    def trades(self) -> tuple[str, ...]:
        """Sales and returns: the types included in rate and discount averages."""
        return (self.sale, self.sale_return)

    @property
    def reported(self) -> tuple[str, ...]:
        """Every type that counts towards the commission amount."""
        return (self.sale, self.sale_return, self.logistics)


OPERATION_TYPES = OperationTypes()


def retained_percent(retail: Column, pay: Column) -> Column:
    """Return the percentage of retail that was not paid out, or null if retail is zero or null."""
    return (1 - F.try_divide(pay, retail)) * 100


def commission_rate(retail: Column, pay: Column) -> Column:
    """Return a line's rate in percent, or 0 unless retail is positive. Averages include that 0."""
    return F.when(retail > 0, retained_percent(retail, pay)).otherwise(0.0)


def contribution(
    operation_type: Column,
    retail: Column,
    pay: Column,
    types: OperationTypes = OPERATION_TYPES,
) -> Column:
    """Return a line's contribution to the commission amount. Returns and logistics reduce it."""
    return (
        F.when(operation_type == types.sale, retail - pay)
        .when(operation_type == types.sale_return, pay - retail)
        .when(operation_type == types.logistics, 0 - pay)
        .otherwise(0.0)
    )


def total_rate(rate: Column, discount: Column) -> Column:
    """Return the implied tariff: commission rate plus buyer discount. Null if either is null."""
    return rate + discount


def sum_or_zero(amount: Column | str, condition: Column | None = None) -> Column:
    """Aggregate: sum the non-null amounts that match an optional condition, or 0 if none do."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(
        F.sum(amount if condition is None else F.when(condition, amount)), F.lit(0)
    )
