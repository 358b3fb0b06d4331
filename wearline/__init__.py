"""Remaining-useful-life analytics for fleet telemetry on Apache Spark."""

from wearline.layout import ENGINES, Layout

__all__ = ["ENGINES", "Layout"]
__version__ = "0.1.0"
