"""Yield and failure analytics for manufacturing test data, built on Spark."""

from yieldline.model import Model
from yieldline.operators.checks import CheckFailed
from yieldline.session import start_session
from yieldline.sources.warehouse import Warehouse

__all__ = ["CheckFailed", "Model", "Warehouse", "start_session"]
