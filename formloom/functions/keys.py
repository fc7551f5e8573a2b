"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from formloom.config import Product


def surrogate_key(value: Column | str) -> Column:
    """Return the SHA-256 hash of a string column as lowercase hex."""
    return F.sha2(value, 256)


def document_key_sql(product: Product, suffix: str) -> str:
    """Return SQL for the surrogate key of a field or value within a tenant's document.

    The tenant id, document id and ``suffix`` expression are concatenated without separators and
    hashed. The key is NULL if any of them is NULL.
    """
    return f"sha2(concat(tenant_id, {product.id_column}, {suffix}), 256)"


def document_key(product: Product, suffix: str) -> Column:
    """Return :func:`document_key_sql` as a column expression."""
    return F.expr(document_key_sql(product, suffix))
