"""Build typed, per-tenant star schemas from versioned JSON form documents with PySpark."""

from formloom.config import AWARD, PROPOSAL, HeaderColumn, Product
from formloom.functions.helpers import register_functions
from formloom.operators.documents import parse_documents
from formloom.operators.model import Model
from formloom.plans.staging_layer import install_staging_layer
from formloom.reports.staging import register_views
from formloom.sources.tables import as_deliveries
from formloom.sources.warehouse import Warehouse

__all__ = [
    "AWARD",
    "PROPOSAL",
    "HeaderColumn",
    "Model",
    "Product",
    "Warehouse",
    "as_deliveries",
    "install_staging_layer",
    "parse_documents",
    "register_functions",
    "register_views",
]
