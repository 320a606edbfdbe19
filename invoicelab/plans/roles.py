"""Header normalization and business-role binding.

Invoice files name the same field in many ways (``InvoiceNo``, ``Invoice No``,
``invoice_no``). Headers are normalized once, then seven business roles are
bound by alias. Every later step takes a :class:`Roles` and adapts to roles that
are absent: a rule without its column is skipped, a derived column without its
inputs is null, and a report without its grouping column is not produced.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

# Role name -> accepted normalized column names, in binding order.
ROLE_ALIASES: dict[str, tuple[str, ...]] = {
    "invoice": ("invoiceno", "invoice_no"),
    "stock": ("stockcode", "stock_code"),
    "quantity": ("quantity",),
    "date": ("invoicedate", "invoice_date"),
    "price": ("unitprice", "unit_price"),
    "customer": ("customerid", "customer_id"),
    "country": ("country",),
}

ROLE_ORDER: tuple[str, ...] = tuple(ROLE_ALIASES)


def normalize_name(name: str) -> str:
    """Strip, turn each space, hyphen and slash into ``_``, lower-case.

    Runs are not collapsed and camel case is not split, so ``InvoiceDate``
    gives ``invoicedate`` and ``'Invoice  No'`` gives ``invoice__no``.
    """
    out = name.strip()
    for ch in (" ", "-", "/"):
        out = out.replace(ch, "_")
    return out.lower()


@dataclass(frozen=True)
class Roles:
    """Column bound to each business role, or None when the input lacks it."""

    invoice: str | None = None
    stock: str | None = None
    quantity: str | None = None
    date: str | None = None
    price: str | None = None
    customer: str | None = None
    country: str | None = None

    def bound(self) -> list[str]:
        """Columns bound to a role, in role order."""
        return [getattr(self, f.name) for f in fields(self) if getattr(self, f.name)]

    def count(self) -> int:
        return len(self.bound())


def resolve_roles(columns: list[str]) -> Roles:
    """Bind each role to the first column (by position) equal to one of its aliases."""
    binding: dict[str, str | None] = {}
    for role, aliases in ROLE_ALIASES.items():
        binding[role] = next((c for c in columns if c in aliases), None)
    return Roles(**binding)


# Canonical roles of the cleaned invoice-feed table (lower-cased raw headers).
FEED_ROLES = Roles(
    invoice="invoiceno",
    stock="stockcode",
    quantity="quantity",
    date="invoicedate",
    price="unitprice",
    customer="customerid",
    country="country",
)

# Roles of the typed till ledger, which already uses snake_case names.
LEDGER_ROLES = Roles(
    invoice="invoice_no",
    stock="stock_code",
    quantity="quantity",
    date="invoice_date",
    price="unit_price",
    customer="customer_id",
    country="country",
)
