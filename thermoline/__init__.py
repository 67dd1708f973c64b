"""Spoilage-risk and emissions analytics for temperature-controlled shipments, built on PySpark."""

from thermoline.plans.models import Models
from thermoline.rules import Rules
from thermoline.session import create_session
from thermoline.sources.raw import Sources
from thermoline.sources.store import TableStore

__all__ = ["Models", "Rules", "Sources", "TableStore", "create_session"]
