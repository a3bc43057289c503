"""Header resolution: which columns of an upload hold the four transaction fields.

Only names are looked at.  A name is read as a set of lower-case words, and each field says
which words it accepts and which rule it out.  All claims that columns could make are listed
in order of precedence, and the first claim on a column and on a field wins.
"""

from __future__ import annotations

import re

#: Words that identify each field (every word of a phrase is needed) and words that rule it out.
FIELD_WORDS = {
    "customer_id": (
        ["id customer", "id pelanggan", "id pembeli", "id member", "id user", "userid", "customerid"],
        "invoice order transaction trx",
    ),
    "transaction_date": (["date", "tanggal", "tgl"], ""),
    "invoice_id": (
        ["invoice", "invoiceid", "orderid", "id order", "id trx", "id transaction", "id transaksi", "no order", "no pesanan"],
        "customer pelanggan user date tanggal",
    ),
    "amount": (
        ["amount", "total", "nominal", "revenue", "price", "harga", "sales", "belanja"],
        "customer pelanggan date invoice order id",
    ),
}
CANONICAL = list(FIELD_WORDS)
#: One word of a header: an acronym before a capitalised word, a word with its capitals, or capitals alone.
WORD = re.compile(r"[A-Z]+(?=[A-Z][a-z])|[A-Z]*[a-z0-9]+|[A-Z]+")


def header_tokens(name: str) -> set[str]:
    """The words of a header: 'customerID' gives customer and id, 'no_pesanan' gives no and pesanan."""
    return {word.lower() for word in WORD.findall(name)}


def resolve_headers(columns: list[str]) -> dict[str, str]:
    """Column name -> field, for the columns that hold one.

    Columns named exactly like a field come first, then columns from left to right; a column
    prefers fields in the order of ``CANONICAL``.
    """
    claims = []
    for position, column in enumerate(columns):
        words = header_tokens(column)
        for preference, (field, (phrases, vetoes)) in enumerate(FIELD_WORDS.items()):
            fits = words.isdisjoint(vetoes.split()) and any(words.issuperset(p.split()) for p in phrases)
            if column == field or fits:
                claims.append((column != field, position, preference, column, field))
    found: dict[str, str] = {}
    for *_, column, field in sorted(claims):
        if column not in found and field not in found.values():
            found[column] = field
    return found
