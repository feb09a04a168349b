"""Spark pipelines that build dashboards and climate reports from daily weather station text files."""

from weatherloom.dataset import Dataset, open_data
from weatherloom.session import build_session
from weatherloom.sources.downloads import TextDownloads
from weatherloom.sources.warehouse import Warehouse

__all__ = ["Dataset", "TextDownloads", "Warehouse", "build_session", "open_data"]
__version__ = "0.1.0"
